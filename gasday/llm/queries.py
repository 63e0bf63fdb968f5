"""Queries that run the corpus operators on a data directory's tables with production settings.

Each query takes a session and the directory, and returns one row per document, page or vector.
Long outputs are reported as SHA-256 digests so that two runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    substring_index,
)

from gasday.llm import bpe, warc
from gasday.llm.backoff import score_by_backoff
from gasday.llm.decontamination import find_contamination
from gasday.llm.embedding_dedup import link_embeddings
from gasday.llm.frames import read_corpus_table, repartition_if_small
from gasday.llm.languages import fit_languages, identify_languages
from gasday.llm.quality import classify_quality
from gasday.llm.repeats import remove_duplicate_spans
from gasday.llm.simhash import group_near_duplicates
from gasday.llm.toxicity import fit_toxicity, score_toxicity
from gasday.session import new_scratch_path
from gasday.sources.paths import SharedPath

TOKENIZER_FILE = "word_bpe_49k.json"

# DuckDB reference implementations of two queries, which the tests use to check the results.
BENCHMARK_OVERLAP_SQL = r"""
    WITH split AS (
        SELECT kind, id, regexp_extract_all(
            translate(coalesce(text, ''),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
              UNION ALL SELECT 'item', item_id, text FROM benchmark)),
    windows AS (
        SELECT id AS item_id, least(len(words), 10) AS size, words[start : start + 9] AS passage
        FROM split, unnest(range(1, greatest(len(words) - 8, 2))) AS starts(start)
        WHERE kind = 'item' AND len(words) > 0),
    hits AS (
        SELECT id, item_id, unnest(range(start, start + size)) AS place
        FROM (SELECT id, start, size, words[start : start + size - 1] AS passage
              FROM split, (SELECT DISTINCT size FROM windows),
                   unnest(range(1, len(words) + 1)) AS starts(start)
              WHERE kind = 'document')
        JOIN windows USING (size, passage))
    SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
           count(DISTINCT item_id) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item_id::text, ',' ORDER BY item_id::text), ''))
               AS items_sha256,
           count(place) > 0 AS contaminated
    FROM split LEFT JOIN hits USING (id) WHERE kind = 'document' GROUP BY id
"""
ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha256(coalesce(html, '')) AS payload_digest,
               min(page_id) OVER (PARTITION BY html) AS original
        FROM pages)
    SELECT page_id, payload_bytes, payload_digest,
           if(payload_bytes >= 100 AND original < page_id, 'revisit', 'response') AS record_type,
           if(record_type = 'revisit', original, NULL) AS refers_to
    FROM payloads
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and report the items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    contamination = find_contamination(read_documents(spark, data_dir), benchmark)
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a fifth of the labels for testing."""
    documents = read_documents(spark, data_dir)
    held_out = _assign_fold(5) == 0
    model = fit_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash and group fingerprints within a Hamming distance of 2."""
    grouped = group_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return grouped.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of at least 400 bytes and summarize the result for each document."""
    return remove_duplicate_spans(
        read_documents(spark, data_dir), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in `output_dir`, make them splittable, and read them back."""
    output_dir = SharedPath(spark, output_dir or new_scratch_path(spark)).qualified()
    pages = repartition_if_small(read_corpus_table(spark, data_dir, "pages"), "page_id")
    archives = warc.write_archives(pages, f"{output_dir}/whole")
    index = warc.read_index(warc.normalize_archives(archives, f"{output_dir}/indexed"))
    return warc.read_archives(index).select(
        _after_colon("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        _after_colon("payload_digest").alias("payload_digest"),
        "record_type",
        _after_colon("refers_to").cast("long").alias("refers_to"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary and other languages, holding out a third for testing."""
    documents = read_documents(spark, data_dir)
    held_out = _assign_fold(3) == 1
    return identify_languages(
        documents, fit_languages(documents.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        array_join("languages.lang", ",").alias("langs"),
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's stupid-backoff score from leave-one-out trigram counts."""
    scores = score_by_backoff(read_documents(spark, data_dir), order=3, discount=0.4)
    names = ("n_unseen", "n_unigram", "n_bigram", "n_trigram")
    matches = {name: col("matches")[n] for n, name in enumerate(names)}
    return scores.withColumns(matches).drop("matches")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group vectors within each label, using a cosine similarity threshold of 0.98."""
    return link_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report the token count and both digests."""
    return bpe.round_trip(
        read_documents(spark, data_dir), load_vocabulary(tokenizer_path)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def quality_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text, and whether to keep it."""
    return classify_quality(
        read_documents(spark, data_dir), read_trusted(spark, data_dir)
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def read_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the IDs of the documents labelled as high quality."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )


def load_vocabulary(path: str | None = None) -> bpe.Vocabulary:
    """Load a tokenizer file, defaulting to the word-level tokenizer in `TOKENIZER_DIR`."""
    return bpe.Vocabulary.load(
        path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _after_colon(column: str) -> Column:
    return substring_index(column, ":", -1)
