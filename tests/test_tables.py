"""Test atomic table appends and publishing."""

from datetime import date, timedelta
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from gasday.session import run_concurrently, get_checkpoint_dir
from gasday.sources import paths
from gasday.sources.data_folder import query_raw_tables
from gasday.sources.keyed_table import KeyedTable
from gasday.sources.tables import AppendTable, PublishedSet, PublishedTable
from tests.support import (
    SimulatedCrash,
    after_load,
    price_row,
    values,
    volume_row,
    write_tables,
)

SCHEMA = {"key": "bigint", "name": "string"}


def make_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key int, name string").select(
        "name", "key"
    )


def make_failing_df(spark):
    """Return a DataFrame whose write fails in one task while other tasks write their files."""
    name_col = when(col("id") == 99, raise_error("lost")).otherwise("x")
    return spark.range(100, numPartitions=4).select(
        col("id").alias("key"), name_col.alias("name")
    )


def test_append_resolves_columns_by_name_and_writes_plain_parquet(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA)
    table.create()
    assert table.is_empty() and table.read().dtypes == list(SCHEMA.items())
    table.append(make_df(spark, (1, "a")))
    table.create()
    table.append(make_df(spark, (1, "a")))
    table.append(make_df(spark))
    assert not table.is_empty()
    assert values(spark.read.parquet(table.folder.uri), "key", "name") == [(1, "a")] * 2


def test_schema_evolution_allows_new_columns_and_rejects_type_changes(spark, tmp_path):
    AppendTable(spark, str(tmp_path), SCHEMA).append(make_df(spark, (1, "a")))
    evolved_table = AppendTable(spark, str(tmp_path), SCHEMA | {"note": "string"})
    evolved_table.append(make_df(spark, (2, "b")).withColumn("note", lit("new")))
    assert values(evolved_table.read(), "key", "note") == [(1, None), (2, "new")]
    with pytest.raises(ValueError, match="stores key as bigint"):
        AppendTable(spark, str(tmp_path), {"key": "string"}).append(
            make_df(spark, (3, "c"))
        )


def test_named_load_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    with pytest.raises(PySparkException, match="lost"):
        table.append(make_failing_df(spark), "monday")
    assert table.is_empty()
    table.append(make_df(spark, (1, "a")), "monday")
    table.append(make_df(spark, (2, "b")), "monday")
    assert values(table.read(), "key") == [1]


def test_readers_keep_their_snapshot_and_failed_replace_leaves_table_unchanged(
    spark, tmp_path
):
    table = PublishedTable(spark, str(tmp_path), SCHEMA)
    table.replace(make_df(spark, (1, "a")))
    snapshot_df = table.read()
    with pytest.raises(PySparkException, match="lost"):
        table.replace(make_failing_df(spark))
    table.replace(table.read().withColumn("key", col("key") + 1))
    assert values(snapshot_df, "key") == [1]
    (orphaned_dir,) = table.versions.unused_folders()
    assert orphaned_dir not in str(
        [*snapshot_df.inputFiles(), *table.read().inputFiles()]
    )
    assert values(
        PublishedTable(spark.newSession(), str(tmp_path), SCHEMA).read(), "key"
    ) == [2]


def test_cleanup_bounds_file_count_and_preserves_retained_versions(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path), SCHEMA)
    file_counts = []
    for day in range(5):
        with pytest.raises(SimulatedCrash):
            table.replace(
                make_df(spark, (-1, "abandoned")),
                check=mock.Mock(side_effect=SimulatedCrash),
            )
        table.replace(make_df(spark, (day, "a")), at=after_load(days=day))
        assert table.versions.free(timedelta(hours=24)) == []
        file_counts.append(len(list(tmp_path.rglob("*"))))
    assert file_counts[2] == file_counts[3] == file_counts[4]
    assert [
        values(table.read(version), "key") for version in table.versions.held()
    ] == [[3], [4]]
    table.add(make_df(spark, (5, "b")))
    table.versions.free(timedelta(0))
    assert [
        values(table.read(version), "key") for version in table.versions.held()
    ] == [[4, 5]]


def test_cleanup_reports_data_from_previous_process_without_deleting_it(
    spark, tmp_path, monkeypatch
):
    table = PublishedTable(spark, str(tmp_path), SCHEMA)
    table.replace(make_df(spark, (1, "a")))
    monkeypatch.setattr(paths, "_own", set())
    table.replace(make_df(spark, (2, "b")))
    (skipped_dir,) = table.versions.free(timedelta(0))
    assert (
        values(spark.read.parquet(skipped_dir), "key") == [1]
        and len(table.versions.held()) == 1
    )


def test_interrupted_cleanup_leaves_retained_versions_intact(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path), SCHEMA)
    for key in (1, 2):
        table.replace(make_df(spark, (key, "a")))
    with mock.patch.object(
        paths.SharedPath, "remove_if_own", side_effect=SimulatedCrash
    ):
        with pytest.raises(SimulatedCrash):
            table.versions.free(timedelta(0))
    assert [
        values(table.read(version), "key") for version in table.versions.held()
    ] == [[2]]
    assert (
        table.versions.free(timedelta(0)) == []
        and len(list(tmp_path.glob("_data/*"))) == 1
    )


def test_clear_removes_rows_and_preserves_table_and_schema(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path), SCHEMA)
    table.add(make_df(spark, (1, "a")))
    table.clear()
    assert table.exists() and table.read().isEmpty()
    assert table.read().dtypes == list(SCHEMA.items())


def test_replace_fails_on_concurrent_commit(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path), SCHEMA)
    with pytest.raises(FileExistsError):
        table.replace(
            make_df(spark, (1, "a")),
            check=lambda _: table.add(make_df(spark, (2, "b"))),
        )
    assert values(table.read(), "key") == [2]


def test_published_set_replaces_tables_atomically(spark, tmp_path):
    tables = PublishedSet(spark, str(tmp_path))
    tables.replace(
        {"left": make_df(spark, (1, "a")), "right": make_df(spark, (1, "b"))}
    )
    with pytest.raises(PySparkException, match="lost"):
        tables.replace(
            {"left": make_df(spark, (2, "a")), "right": make_failing_df(spark)}
        )
    actual = {name: values(df, "key") for name, df in tables.read().items()}
    assert actual == {"left": [1], "right": [1]}


def test_upsert_replaces_all_rows_for_matching_keys_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_pending=2)
    table.update(make_df(spark, (1, "a"), (1, "b"), (2, "c"), (2, "d")), "first")
    table.update(make_df(spark, (1, "e")), "second")
    assert values(table.read(), "name") == ["c", "d", "e"]
    table.update(make_df(spark, (3, "f")), "third")
    assert values(table.table.read(), "name") == ["c", "d", "e", "f"]
    assert values(table.read(among=make_df(spark, (2, ""))), "name") == ["c", "d"]
    assert table.has_batch("third") and not table.has_batch("second")


def test_sql_query_resolves_raw_tables_and_binds_parameters(spark, tmp_path):
    prices = [price_row("2025-01-30", 5), price_row("2025-03-01", 6)]
    data_dir = write_tables(
        tmp_path, raw_prices=prices, raw_volumes=[volume_row("2025-01-30", 2)]
    )
    query = """SELECT ref_price_tl_tcm * trade_volume AS turnover
              FROM raw_prices p JOIN raw_volumes USING (market_id) WHERE p.gas_day < :end"""
    result_df = query_raw_tables(spark, data_dir, query, {"end": date(2025, 2, 1)})
    assert values(result_df, "turnover") == [10]


def test_failed_step_does_not_cancel_concurrent_steps(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda divisor: results.append(spark.range(6 // divisor).count()),
            [0, 2],
        )
    assert results == [3]


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
