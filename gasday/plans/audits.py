"""Data quality audits of the landed responses and the raw history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gasday.operators.constraints import check_staged_rows
from gasday.quality import consistency, coverage, payloads, revisions
from gasday.sources.data_folder import (
    read_history,
    read_markets,
    read_payloads,
    read_raw,
    read_table,
)


def response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit landed responses by outcome, showing which would load and why others are rejected."""
    return payloads.audit_responses(read_payloads(spark, data_dir, "feed_responses"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types observed in feed payloads to detect schema drift."""
    return payloads.detect_schema_drift(read_table(spark, data_dir, "feed_responses"))


def staged_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stored and staged raw rows for null days and duplicate ids before a load commits."""
    responses = read_payloads(spark, data_dir, "feed_responses")
    return check_staged_rows(responses, read_history(spark, data_dir))


def dedup_price_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate prices by market and day, keeping all four prices and lineage to the raw row."""
    return revisions.deduplicate_prices_with_lineage(
        read_table(spark, data_dir, "raw_prices")
    )


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrections that the mart ignores because it keeps the first load of each day."""
    return revisions.ignored_corrections(read_history(spark, data_dir))


def price_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a version history with validity periods from repeated price loads."""
    return revisions.price_revision_history(read_table(spark, data_dir, "raw_prices"))


def monthly_volume_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly volumes as of each month end to show restatements."""
    return revisions.monthly_volume_vintages(read_table(spark, data_dir, "raw_volumes"))


def load_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, unchanged and corrected days in each load."""
    return revisions.load_change_audit(read_history(spark, data_dir))


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two feeds by month, reporting the days and volume that the mart drops."""
    return coverage.feed_coverage(*read_raw(spark, data_dir))


def missing_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's missing date ranges as windows to refetch."""
    return coverage.missing_day_gaps(read_history(spark, data_dir))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the raw history of each market and feed as empty, stale or current."""
    return coverage.feed_freshness(
        read_history(spark, data_dir), read_markets(spark, data_dir)
    )


def unfetched_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals that no successful request covered, since missed runs are never caught up."""
    responses = read_payloads(spark, data_dir, "feed_responses")
    return coverage.unfetched_intervals(
        read_table(spark, data_dir, "load_runs"), responses
    )


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile downloaded delimited files against the raw history by day."""
    return consistency.reconcile_exports(
        read_payloads(spark, data_dir, "feed_exports"),
        read_history(spark, data_dir),
        read_markets(spark, data_dir),
    )


def currency_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag implied rates far from the daily median to detect swapped currencies and stale rates."""
    return consistency.find_currency_outliers(read_table(spark, data_dir, "raw_prices"))
