"""Test the command-line interface."""

import pytest

from gasday import cli
from gasday.feeds import VOLUME
from tests.support import (
    price_body,
    response_row,
    run_row,
    values,
    volume_body,
    write_tables,
)

RESPONSES = [
    response_row(1, "prices", price_body(("2025-02-03", 10), ("2025-02-04", 11))),
    response_row(2, "volumes", volume_body(("2025-02-03", 1), ("2025-02-04", 2))),
]


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_end_to_end_from_landed_responses_to_reports(
    spark, warehouse, tmp_path, capsys
):
    data_dir = write_tables(
        tmp_path, load_runs=[run_row(1), run_row(2)], feed_responses=RESPONSES
    )
    assert cli.main(["daily", data_dir, warehouse.root, "--views", "gas"]) == 1
    assert capsys.readouterr().out == "1 runs succeeded, 1 failed\n"
    assert values(spark.table("gas.monthly_volume"), VOLUME) == [3]

    options = ["--set", "first_day=2025-02-04", "--out", str(tmp_path / "series")]
    assert cli.main(["run", "daily_price_volume", warehouse.root, *options]) == 0
    assert values(spark.read.parquet(options[-1]), VOLUME) == [2]

    cli.main(["run", "volume_rollup", warehouse.root])
    assert "|total|" in capsys.readouterr().out

    statement = "SELECT count(*) AS loaded FROM raw_prices WHERE market_id = :market"
    cli.main(["sql", statement, warehouse.root, "--set", "market=1"])
    assert "|2     |" in capsys.readouterr().out


def test_follow_ingests_landing_directory(spark, warehouse, tmp_path):
    data_dir = write_tables(tmp_path, feed_responses=RESPONSES)
    responses_df = spark.read.parquet(f"{data_dir}/feed_responses.parquet")
    responses_df.write.parquet(f"{data_dir}/landing/load=first")
    assert cli.main(["follow", f"{data_dir}/landing", warehouse.root]) == 0
    assert set(values(warehouse.mart.read(), VOLUME)) == {1, 2}


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 70 and all(line.endswith(".") for line in lines)


def test_unknown_setting_is_named_in_error_message():
    with pytest.raises(SystemExit, match="no setting 'tpo'"):
        cli.main(["run", "top_markets_by_volume", "anywhere", "--set", "tpo=3"])
