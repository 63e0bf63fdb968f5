"""Property-based tests comparing the mart with a pure Python reference implementation."""

from datetime import timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gasday.feeds import LIRA, VOLUME
from gasday.operators.mart import build_mart
from gasday.reports.cards import monthly_volume
from tests.support import at, make_df, price_row, values, volume_row

# Use few distinct values around a month boundary so that days and load times often tie.
TIMESTAMPS = st.integers(-3, 3).map(
    lambda step: at("2025-02-01") + step * timedelta(hours=12)
)
AMOUNTS = st.none() | st.integers(-2, 2)


def loads(row_factory):
    return st.lists(
        st.builds(row_factory, TIMESTAMPS, AMOUNTS, TIMESTAMPS, st.integers(1, 2)),
        min_size=10,
    )


def select_rows_by_metric(rows, measure, keep):
    def sort_key(row):
        load_order = row["created_dt"].timestamp() * (1 if keep == "first" else -1)
        return load_order, row["gas_day"], row[measure] is None, row[measure]

    value_by_key = {}
    for row in sorted(rows, key=sort_key):
        value_by_key.setdefault((row["market_id"], row["gas_day"].date()), row[measure])
    return value_by_key


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    loads(price_row),
    loads(volume_row),
    st.sampled_from(["first", "last"]),
    st.integers(1, 4),
)
def test_mart_is_invariant_to_duplicates_and_partitioning(
    spark, prices, volumes, keep, partitions
):
    mart_df = build_mart(
        make_df(spark, "raw_prices", prices + prices[::2]).repartition(partitions),
        make_df(spark, "raw_volumes", volumes[::-1] + volumes[::3]),
        keep=keep,
    )
    price_by_key = select_rows_by_metric(prices, LIRA, keep)
    volume_by_key = select_rows_by_metric(volumes, VOLUME, keep)
    expected = [
        (*key, price_by_key[key], volume_by_key[key])
        for key in sorted(price_by_key.keys() & volume_by_key.keys())
    ]

    assert values(mart_df, "market_id", "gas_day", LIRA, VOLUME) == expected
    monthly_volumes = values(monthly_volume(mart_df), VOLUME)
    assert sum(filter(None, monthly_volumes)) == sum(row[-1] or 0 for row in expected)
