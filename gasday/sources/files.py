"""Readers for responses and exports stored as plain files, one file per delivery.

Metadata comes from Hive-style `name=value` partition directories. A file's modification time is
used as its load time, so it must be preserved when copying. Empty files are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from gasday.schemas import (
    FEED_EXPORTS,
    FEED_RESPONSES,
    Schema,
    conform_to_schema,
    to_ddl,
)


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON files under `feed=<name>/market_id=<id>/run_id=<id>/` as `feed_responses` rows."""
    partition_schema = {"feed": "string", "market_id": "bigint", "run_id": "bigint"}
    files_df = _read_whole_files(spark, path, partition_schema, "response_id", "body")
    return conform_to_schema(
        files_df.withColumn("http_status", lit(None)), FEED_RESPONSES
    )


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read delimited files under `feed=<name>/market_id=<id>/` as `feed_exports` rows."""
    partition_schema = {"feed": "string", "market_id": "bigint"}
    return conform_to_schema(
        _read_whole_files(spark, path, partition_schema, "export_id", "content"),
        FEED_EXPORTS,
    )


def _read_whole_files(
    spark: SparkSession,
    path: str,
    partition_schema: Schema,
    id_col: str,
    payload_col: str,
) -> DataFrame:
    """Read one row per file. An unchanged file keeps the same ID, so it is ingested only once."""
    files_df = spark.read.schema(
        to_ddl({payload_col: "string", **partition_schema})
    ).text(path, wholetext=True)
    modified_at = col("_metadata.file_modification_time")
    return files_df.withColumns(
        {
            id_col: xxhash64(*partition_schema, "_metadata.file_name", modified_at),
            "received_at": modified_at,
        }
    )
