"""From raw documents to token ids: filter by quality, deduplicate, decontaminate, encode.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve their input columns, including any extra ones. Every stage drops rows with a null `doc_id`
and returns empty output for empty input.

Run it as `spark-submit corpus_pipeline.py DATA_DIR FOLDER`.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    length,
    min_by,
    size,
    struct,
    to_json,
)

from gasday.llm import bpe
from gasday.llm.decontamination import find_contamination
from gasday.llm.frames import read_corpus_table
from gasday.llm.quality import classify_quality
from gasday.llm.queries import load_vocabulary, read_documents, read_trusted
from gasday.llm.repeats import deduplicate_passages
from gasday.llm.simhash import group_near_duplicates
from gasday.operators.skew import broadcast_if_small
from gasday.session import build_session, new_scratch_path
from gasday.sources.paths import SharedPath

# Minimum length of a duplicate passage. Over fifty words of prose exceed it, even with short words.
PASSAGE_BYTES = 250


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, including null and empty texts."""
    predictions = classify_quality(docs, read_trusted(spark, sf_dir))
    return _exclude_documents(docs, predictions.filter(~col("keep")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest `doc_id` per SimHash group."""
    groups = group_near_duplicates(docs, shingle_words=3, max_distance=2)
    is_original = bool_or(col("doc_id") == col("component_id")).alias("is_original")
    id_stats = groups.groupBy("doc_id").agg(is_original, count("*").alias("rows"))
    originals = _exclude_documents(docs, id_stats.filter("NOT is_original"))
    duplicate_ids = id_stats.filter("is_original AND rows > 1")
    if duplicate_ids.isEmpty():
        return originals
    rows = originals.join(duplicate_ids, "doc_id", "semi").select(
        struct("*").alias("row")
    )
    deduplicated = rows.groupBy("row.doc_id").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return _exclude_documents(originals, duplicate_ids).unionByName(
        deduplicated.select("row.*")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, and drop documents left empty."""
    deduplicated = deduplicate_passages(docs, PASSAGE_BYTES)
    return deduplicated.withColumn("n_chars", length("text").cast("long")).select(
        *docs.columns
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    contamination = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _exclude_documents(docs, contamination.filter("contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, token count and decoded text."""
    decoded = bpe.round_trip(docs, load_vocabulary())
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return decoded.select("doc_id", n_tokens, "ids", col("text").alias("decoded"))


STAGES = [
    ("quality_classifier", keep_fluent),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the `documents` table, checkpointing each stage's output in `folder`.

    Output is renamed to its stage's name only once fully written. Given the `folder` of an
    interrupted run, the pipeline resumes after the last completed stage, so changed input tables
    need a new folder. A folder created from a different data directory is rejected.
    """
    output_dir = SharedPath(spark, folder or new_scratch_path(spark))
    docs = read_documents(spark, sf_dir)
    _check_results_source(output_dir, SharedPath(spark, sf_dir).qualified())
    for name, stage in STAGES:
        if not (output_dir / name).exists():
            _publish(stage(spark, docs, sf_dir), output_dir, name)
        docs = spark.read.parquet((output_dir / name).uri)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print the document count after each stage."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("data_dir", help="holds documents, labels and benchmark")
    parser.add_argument(
        "folder", help="for each stage's result; finished stages are not repeated"
    )
    arguments = parser.parse_args(argv)
    spark = build_session()
    run(spark, arguments.data_dir, arguments.folder)
    for name, _ in STAGES:
        doc_count = spark.read.parquet(f"{arguments.folder}/{name}").count()
        print(f"{name}: {doc_count} documents")


def _check_results_source(output_dir: SharedPath, source: str) -> None:
    marker_file = output_dir / "_source"
    if not marker_file.exists():
        marker_file.publish_text(source)
    if (recorded_source := marker_file.read_text()) != source:
        raise ValueError(
            f"{output_dir.uri} holds the results for {recorded_source}, not for {source}"
        )


def _publish(df: DataFrame, output_dir: SharedPath, name: str) -> None:
    staging_path = (output_dir / "_drafts").new_child()
    try:
        df.write.parquet(staging_path.uri)
        staging_path.rename(output_dir / name)
    finally:
        staging_path.remove_if_own()


def _exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join on `doc_id`. Texts are shuffled only if there are too many ids to broadcast."""
    ids = broadcast_if_small(excluded.select("doc_id"))
    return (
        docs.filter(isnotnull("doc_id"))
        .join(ids, "doc_id", "anti")
        .select(*docs.columns)
    )


if __name__ == "__main__":
    main()
