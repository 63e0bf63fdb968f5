"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests.support import Record, collect_records

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "key score count bucket node label spans covered fingerprint n_words perplexity keep ids "
    "text_hash others digest payload readable"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "...",
    "a",
    "Ünï cödé 日本語 🙂",
    "\x00\x01 nul",
    "x" * 5_000,
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ta ne ri so lu ka mi do"
) -> str:
    """Generate text with Zipf-like word frequencies, as in natural language."""
    rng = random.Random(seed)
    parts = syllables.split()
    weights = [1 / rank for rank in range(1, len(parts) + 1)]
    return " ".join(
        "".join(rng.choices(parts, weights, k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None | tuple]
) -> DataFrame:
    """Build a documents DataFrame from texts (IDs start at 0) or (doc_id, text[, lang]) tuples.

    Adds conflicting columns and, for non-empty input, a null-ID row. Operators must tolerate both.
    """
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    rows = [(*row, None)[:3] for row in [*rows, (None, "a text without an id")] if rows]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    metadata_columns = {
        "source": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    return with_conflicting_columns(df.withColumns(metadata_columns))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Record]:
    return {row[key]: row for row in collect_records(df)}


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def run_corpus_sql(data_dir: str, statement: str) -> list[Record]:
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "pages"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(statement).to_arrow_table().to_pylist()
