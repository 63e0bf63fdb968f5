"""Stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, pmod, when, xxhash64

from gasday.llm.frames import select_texts
from gasday.operators.skew import broadcast_if_small
from gasday.session import materialize

SAMPLE_BUCKETS = 1_000


def sample_by_label(
    documents: DataFrame, labels: DataFrame, bytes_per_label: int
) -> DataFrame:
    """Sample distinct, untruncated texts with their `label`, up to `bytes_per_label` for each label.

    `labels` has `doc_id` and a low-cardinality `label`. Empty texts and null labels are excluded.
    Each label's texts are hashed into buckets of about a thousandth of the byte budget, and
    buckets are selected in order if they fit. The sample is therefore independent of partitioning,
    and includes all texts of any label that fits within the budget.
    """
    corpus = select_texts(documents).withColumn("draw", xxhash64("text"))
    sizes = corpus.select("doc_id", "draw", octet_length("text").alias("bytes"))
    candidates = materialize(
        sizes.join(labels.select("doc_id", "label").dropna(), "doc_id")
        .filter(col("bytes") > 0)
        .groupBy("label", "draw", "bytes")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    bucket = lit(None).cast("long")
    for label, total_bytes in candidates.groupBy("label").sum("bytes").collect():
        n_buckets = 1 + total_bytes * SAMPLE_BUCKETS // bytes_per_label
        bucket = when(col("label") == label, pmod("draw", lit(n_buckets))).otherwise(
            bucket
        )
    candidates = candidates.withColumn("lot", bucket).filter(
        col("lot") <= 2 * SAMPLE_BUCKETS
    )

    used_bytes, selected_buckets = Counter(), {}
    for label, bucket_id, size in sorted(
        candidates.groupBy("label", "lot").sum("bytes").collect()
    ):
        if used_bytes[label] + size <= bytes_per_label:
            used_bytes[label] += size
            selected_buckets.setdefault(label, []).append(str(bucket_id))
    is_sampled = lit(False)
    for label, bucket_ids in selected_buckets.items():
        is_sampled |= (col("label") == label) & expr(
            f"lot IN ({', '.join(bucket_ids)})"
        )
    sampled_keys = broadcast_if_small(
        candidates.filter(is_sampled).select("doc_id", "draw", "label")
    )
    return (
        corpus.join(sampled_keys, ["doc_id", "draw"]).select("text", "label").distinct()
    )
