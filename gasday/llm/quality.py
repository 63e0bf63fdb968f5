"""Perplexity-based quality filtering with a language model fitted on trusted text."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    percentile,
    when,
    xxhash64,
)

from gasday.llm.frames import select_texts, work_tables
from gasday.llm.kneser_ney import fit_kneser_ney, compute_perplexities
from gasday.operators.skew import broadcast_if_small
from gasday.session import materialize

MAX_RUN = 2
# Assumed vocabulary size. A small corpus's own would make out-of-vocabulary words too likely.
VOCABULARY_SIZE = 1_000_000
# Bins per unit of log perplexity. Values are rounded up to a bin before computing quantiles, so
# the aggregation buffer holds one count per bin regardless of a language's document count.
RESOLUTION = 200


def classify_quality(
    documents: DataFrame,
    trusted: DataFrame,
    *,
    order: int = 3,
    quantile: float = 0.95,
    tolerance: float = 3.0,
    min_examples: int = 10,
) -> DataFrame:
    """Classify (`doc_id`, `text`, `lang`) documents by perplexity under a model of trusted text.

    `trusted` lists the `doc_id` of each trusted document. A Kneser-Ney model is fitted on their
    distinct texts. Training texts and their duplicates are scored leave-one-out, since the model
    would otherwise overestimate their likelihood. Each language's threshold is `tolerance` times
    the `quantile` of the perplexities of all its trusted documents. Null counts as a language.
    Languages with fewer than `min_examples` trusted documents fall back to the global threshold.

    The result has `lang`, `n_words`, `perplexity`, `threshold`, `keep` and `tier`, the perplexity
    tercile among all documents of the language: head, middle or tail. The threshold is inclusive.
    Documents without words, including null texts, have no perplexity or tier and are rejected.
    Without trusted texts there is no threshold, and all other documents are kept. Rows that share
    an ID are treated as one document, with the alphabetically first language.
    """
    corpus = select_texts(documents, "lang")
    trusted = trusted.select("doc_id").distinct()
    corpus = corpus.withColumn("text_hash", xxhash64("text"))
    spark = documents.sparkSession
    with work_tables(spark) as store, work_tables(spark, packed=True) as model_store:
        trusted_flags = trusted.withColumn("is_example", lit(True))
        metadata = store(corpus.drop("text").join(trusted_flags, "doc_id", "left"))
        model = fit_kneser_ney(
            _get_trusted_texts(corpus, metadata), order, VOCABULARY_SIZE, model_store
        )
        scores = compute_perplexities(corpus, model, MAX_RUN, leave_out=True)
        min_aggs = (F.min(name).alias(name) for name in ("lang", "is_example"))
        doc_stats = metadata.groupBy("doc_id").agg(*min_aggs, count("*").alias("rows"))

        n_words = col("n_tokens") - col("rows")
        scored = scores.join(doc_stats, "doc_id").withColumns(
            {"n_words": n_words, "perplexity": when(n_words > 0, col("perplexity"))}
        )
        return materialize(
            _apply_thresholds(store(scored), quantile, tolerance, min_examples)
        )


def _get_trusted_texts(corpus: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the non-empty trusted texts, deduplicated by hash before any text is shuffled."""
    canonical_ids = (
        metadata.filter("is_example")
        .groupBy("text_hash")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    trusted = corpus.join(
        broadcast_if_small(canonical_ids), ["doc_id", "text_hash"], "semi"
    )
    return (
        trusted.filter(col("text") != "")
        .select("doc_id", "text_hash", "text")
        .distinct()
    )


def _apply_thresholds(
    scored: DataFrame, quantile: float, tolerance: float, min_examples: int
) -> DataFrame:
    perplexity = col("perplexity")
    trusted_ppl = when(col("is_example"), perplexity)
    lang_quantiles = scored.groupBy(col("lang").alias("language")).agg(
        when(
            count(trusted_ppl) >= min_examples, _approx_quantile(trusted_ppl, quantile)
        ).alias("usual"),
        _approx_quantile(perplexity, 1 / 3).alias("head"),
        _approx_quantile(perplexity, 2 / 3).alias("middle"),
    )
    global_quantile = lit(
        scored.agg(_approx_quantile(trusted_ppl, quantile)).first()[0]
    ).cast("double")
    threshold = tolerance * coalesce("usual", global_quantile)
    keep = coalesce(perplexity <= coalesce(threshold, lit(math.inf)), lit(False))
    tier = (
        when(perplexity <= col("head"), "head")
        .when(perplexity <= col("middle"), "middle")
        .when(perplexity.isNotNull(), "tail")
    )
    joined = scored.join(
        broadcast_if_small(lang_quantiles), col("lang").eqNullSafe(col("language"))
    )
    result_cols = {"threshold": threshold, "keep": keep, "tier": tier}
    return joined.withColumns(result_cols).select(
        "doc_id", "lang", "n_words", "perplexity", *result_cols
    )


def _approx_quantile(perplexity: Column, quantile: float) -> Column:
    return exp(percentile(ceil(log(perplexity) * RESOLUTION), quantile) / RESOLUTION)
