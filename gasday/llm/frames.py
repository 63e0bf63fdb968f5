"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from gasday.session import defaults, get_checkpoint_dir
from gasday.sources.data_folder import table_path
from gasday.sources.paths import SharedPath

# Offsets are valid only in their source text, so the hash distinguishes texts that share an id.
TEXT_KEY = ["doc_id", "text_hash"]
SPANS_TYPE = "array<struct<start: long, end: long>>"
_WRITE_CONF = {
    # Staging a table truncates its lineage, so its shuffle files can be deleted to free disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: several copies of each are held outside the JVM heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
}
# By default, Parquet checks its write buffer at most every 100 rows and reads 4,096 rows at once.
# With multi-megabyte rows, only small row groups prevent buffering a task's entire input.
_PACKED_PARQUET_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def repartition_if_small(stored: DataFrame, key: str) -> DataFrame:
    """Repartition a stored table by `key` if it has fewer partitions than there are cores."""
    cores = stored.sparkSession.sparkContext.defaultParallelism
    return (
        stored.repartition(cores, key)
        if stored.rdd.getNumPartitions() < cores
        else stored
    )


def select_texts(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `doc_id`, `text` and `extra_cols`, dropping null ids and filling null text with ''."""
    return documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text"), *extra_cols
    )


def select_keyed_texts(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Apply `select_texts` and add `text_hash`, so the result has all `TEXT_KEY` columns."""
    return select_texts(documents, *extra_cols).withColumn("text_hash", F.hash("text"))


class StagingStore:
    """Stages DataFrames as Parquet in a new subdirectory of the shared checkpoint directory.

    Staged tables survive executor loss and, unlike checkpoints, support column pruning. Set
    `packed` for rows that hold large arrays, so they are written and read a few at a time.
    """

    def __init__(self, spark: SparkSession, packed: bool = False) -> None:
        self.spark = spark
        self.folder = SharedPath(spark, get_checkpoint_dir(spark)).new_child()
        self.options = {
            "compression": "zstd",
            **(_PACKED_PARQUET_OPTIONS if packed else {}),
        }

    def __call__(
        self, df: DataFrame, key: str | None = None, num_buckets: int = 1
    ) -> DataFrame:
        """Write `df` and read it back. Bucket by `key`, if given, so grouping needs no shuffle."""
        table_name = f"gasday_{uuid.uuid4().hex}"
        path = self.folder / table_name
        with defaults(self.spark, _WRITE_CONF):
            if key is None:
                df.write.options(**self.options).parquet(path.uri)
                return self.spark.read.schema(df.schema).parquet(path.uri)
            # Create an empty table first: an insert cleans up its shuffle files, but CTAS does not.
            writer = df.limit(0).write.bucketBy(num_buckets, key)
            writer.saveAsTable(
                table_name, "parquet", path=path.qualified(), **self.options
            )
            try:
                df.write.insertInto(table_name)
                return self.spark.table(table_name)
            finally:
                # A resolved table no longer needs its catalog entry. Dropping it keeps the files.
                self.spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def work_tables(spark: SparkSession, packed: bool = False) -> Iterator[StagingStore]:
    """Yield a staging store that is deleted on exit. Results must be materialized before then."""
    store = StagingStore(spark, packed)
    try:
        yield store
    finally:
        store.folder.remove_if_own()


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent [`start`, `end`) intervals into a sorted `spans` array per key.

    `covered` is their total length. Each key identifies one text, whose length bounds its row count.
    """
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    starts_new_span = coalesce(col("start") > prev_max_end, lit(True))
    merged_df = (
        spans.withColumn("opening", when(starts_new_span, col("start")))
        .withColumn("opening", F.max("opening").over(window))
        .groupBy(*keys, col("opening").alias("start"))
        .agg(F.max("end").alias("end"))
    )
    return merged_df.groupBy(*keys).agg(
        sort_array(collect_list(struct("start", "end")))
        .cast(SPANS_TYPE)
        .alias("spans"),
        F.sum(col("end") - col("start")).alias("covered"),
    )
