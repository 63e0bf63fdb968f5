"""Helpers for reading Parquet folders as streams and starting checkpointed queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gasday.schemas import TABLES, Schema, to_ddl
from gasday.session import defaults, is_local
from gasday.sources.data_folder import read_table, table_path
from gasday.sources.tables import AppendTable
from gasday.sources.warehouse import Warehouse

# Takes a micro-batch and its name, which stays the same when it is replayed after a restart.
BatchHandler = Callable[[DataFrame, str], None]

# State never expires here, so store it on disk in RocksDB unless the session overrides this.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MAX_FILES_PER_BATCH = 10_000
_ADAPTIVE = "spark.sql.adaptive.enabled"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: Schema,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream a folder's Parquet files, overriding Spark's default one-week file age limit."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(to_ddl(schema)).parquet(path).selectExpr(*schema)


def read_load_stream(
    table: AppendTable, files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream an append-only table's existing loads, followed by new loads as they are added."""
    table.create()
    schema = {**table.schema, "load": "string"}
    return read_parquet_stream(
        table.spark, table.folder.uri, schema, files_per_batch
    ).drop("load")


def replay_table(
    warehouse: Warehouse, data_dir: str, table: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as several micro-batches, to bootstrap a streaming job from history.

    A table with too few files to split is first repartitioned into a copy inside the warehouse.
    """
    spark, schema = warehouse.spark, TABLES[table]
    df = read_table(spark, data_dir, table)
    num_files = len(df.inputFiles())
    if num_files >= num_batches:
        files_per_batch = min(num_files // num_batches, MAX_FILES_PER_BATCH)
        return read_parquet_stream(
            spark, table_path(data_dir, table), schema, files_per_batch
        )
    parallelism = spark.sparkContext.defaultParallelism
    staging_table = AppendTable(spark, f"{warehouse.root}/_replay/{table}", schema)
    staging_table.append(df.repartition(num_batches * parallelism), "all")
    return read_load_stream(staging_table, parallelism)


def with_adaptive_execution(spark: SparkSession, handler: BatchHandler) -> BatchHandler:
    """Wrap `handler` to run with the adaptive query execution (AQE) setting of `spark`.

    Spark disables AQE for stateful streams and then ignores rebalance hints, so every state
    partition would write its own files. Re-enabling it does not affect state partitioning, since
    the batch has already been planned when the handler runs.
    """
    session_aqe = spark.conf.get(_ADAPTIVE)

    def handle_with_aqe(batch_df: DataFrame, batch_name: str) -> None:
        conf = batch_df.sparkSession.conf
        previous_aqe = conf.get(_ADAPTIVE)
        conf.set(_ADAPTIVE, session_aqe)
        try:
            handler(batch_df, batch_name)
        finally:
            conf.set(_ADAPTIVE, previous_aqe)

    return handle_with_aqe


def start(
    stream_df: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a query with trigger interval `every`. If unset, stop once caught up."""
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        handler(batch_df, f"{query_id}-{batch_id}")

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # Each partition opens and commits a state store in every batch, regardless of its size, so use
    # one partition per core in local mode.
    local_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with defaults(spark, STATE_SETTINGS | (local_settings if is_local(spark) else {})):
        return writer.start()
