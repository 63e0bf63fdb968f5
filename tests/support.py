"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gasday.feeds import DOLLAR, DOLLAR_MMBTU, EURO, LIRA, VOLUME
from gasday.schemas import TABLES
from gasday.sources.paths import SharedPath

Record = dict[str, Any]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(38,10)": pa.decimal128(38, 10),
    "decimal(38,18)": pa.decimal128(38, 18),
}
LOADED_AT = datetime(2025, 2, 3, 9, tzinfo=UTC)


def at(text: str) -> datetime:
    """Parse an ISO timestamp into a UTC datetime, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def after_load(**duration: float) -> datetime:
    return LOADED_AT + timedelta(**duration)


def price_row(
    day: Any, lira: Any, loaded: Any = LOADED_AT, market: int = 1, **more: Any
) -> Record:
    prices = {EURO: 1, LIRA: lira, DOLLAR: 1, DOLLAR_MMBTU: 1}
    return _raw_row(day, loaded, market) | prices | more


def volume_row(
    day: Any, volume: Any, loaded: Any = LOADED_AT, market: int = 1, **more: Any
) -> Record:
    return _raw_row(day, loaded, market) | {VOLUME: volume} | more


def mart_row(
    day: Any, lira: Any, volume: Any = 1, market: int = 1, **more: Any
) -> Record:
    measures = {EURO: 1, LIRA: lira, DOLLAR: 1, VOLUME: volume}
    return {"market_id": market, "gas_day": day, "ts": LOADED_AT} | measures | more


def run_row(run_id: int, market: int = 1, **more: Any) -> Record:
    interval = {"interval_start": LOADED_AT, "interval_end": after_load(days=1)}
    return (
        {"run_id": run_id, "market_id": market, "run_type": "scheduled"}
        | interval
        | more
    )


def response_row(response_id: int, feed: str, body: str | None, **more: Any) -> Record:
    metadata = {"response_id": response_id, "run_id": 1, "market_id": 1, "feed": feed}
    return (
        metadata | {"received_at": LOADED_AT, "http_status": 200, "body": body} | more
    )


def price_body(*daily_prices: tuple[str, Any]) -> str:
    default_prices = {"grfEur": 1, "grfUsd": 1, "grfUsdMmBtu": 1}
    return json.dumps(
        {
            "items": [
                {"date": day, "grfTl": lira, **default_prices}
                for day, lira in daily_prices
            ]
        }
    )


def volume_body(*daily_volumes: tuple[str, Any]) -> str:
    return json.dumps(
        {
            "items": [
                {"gasDay": day, "tradeVolume": volume} for day, volume in daily_volumes
            ]
        }
    )


def make_df(spark: SparkSession, table: str, records: Iterable[Record]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, records))


def make_arrow_table(table: str, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table with `table`'s schema. Dates, timestamps and decimals may be strings."""
    columns = TABLES[table].items()
    typed_rows = [
        {name: _coerce_value(row.get(name), dtype) for name, dtype in columns}
        for row in records
    ]
    fields = [(name, ARROW_TYPES[dtype]) for name, dtype in columns]
    return pa.Table.from_pylist(typed_rows, pa.schema(fields))


def write_tables(folder: Path, **tables: Iterable[Record]) -> str:
    """Write every table to `folder` as Parquet and return its path. Omitted tables are empty."""
    for table in TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def collect_records(df: DataFrame) -> list[Record]:
    return _to_utc_records(df.toArrow())


def values(df: DataFrame, *columns: str) -> list[Any]:
    """Collect `columns` as tuples (scalars for a single column), sorted with nulls first."""
    rows = sorted(
        (tuple(row.values()) for row in collect_records(df.select(*columns))),
        key=_null_safe_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_sql(data_dir: str, statement: str) -> list[Record]:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return _to_utc_records(connection.sql(statement).to_arrow_table())


def assert_same_rows(actual: list[Record], expected: list[Record]) -> None:
    """Assert that rows match in any order. Floats use a tolerance; other values must be exact."""
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=_non_float_sort_key),
        sorted(expected, key=_non_float_sort_key),
    ):
        assert list(row) == list(expected_row)
        assert all(
            map(_values_match, row.values(), expected_row.values())
        ), f"{row} != {expected_row}"


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the process running a job."""


@contextmanager
def stop_before_publishing(table: str) -> Iterator[None]:
    """Simulate a crash after a job writes its rows for `table` but before it commits them."""
    original_rename = SharedPath.rename

    def rename_or_crash(source: SharedPath, target: SharedPath) -> None:
        if f"/{table}.parquet/" in target.uri:
            raise SimulatedCrash(table)
        original_rename(source, target)

    with mock.patch.object(SharedPath, "rename", rename_or_crash):
        yield


def _raw_row(day: Any, loaded: Any, market: int) -> Record:
    return {
        "id": str(uuid.uuid4()),
        "market_id": market,
        "gas_day": day,
        "created_dt": loaded,
    }


def _coerce_value(value: Any, dtype: str) -> Any:
    if value is not None and dtype.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and dtype in ("date", "timestamp"):
        return date.fromisoformat(value) if dtype == "date" else at(value)
    return value


def _to_utc_records(table: pa.Table) -> list[Record]:
    fields = [
        (
            field.with_type(ARROW_TYPES["timestamp"])
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def _null_safe_sort_key(row: Iterable[Any]) -> list[tuple[bool, Any]]:
    return [(value is not None, value) for value in row]


def _non_float_sort_key(row: Mapping[str, Any]) -> list[tuple[bool, Any]]:
    return _null_safe_sort_key(
        None if isinstance(value, float) else value for value in row.values()
    )


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right
