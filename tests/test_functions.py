"""Test column expressions for dates, numbers and delimited text."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from gasday.functions import dates, delimited, numbers
from tests.support import at, collect_records


def assert_expression_results(spark, expression, cases, input_type="string"):
    input_df = spark.createDataFrame([(text,) for text in cases], "text string")
    actual = collect_records(
        input_df.withColumn("result", expression(col("text").cast(input_type)))
    )
    assert {row["text"]: row["result"] for row in actual} == cases


def test_parse_instant_requires_full_valid_date_and_defaults_to_utc(spark):
    valid = {
        "2025-01-30": at("2025-01-30T00:00"),
        "2024-02-29 23:59:59": at("2024-02-29T23:59:59"),
        "2024-03-10T02:30:00": at("2024-03-10T02:30"),
        "2025-01-30T00:00:00+03:00": at("2025-01-29T21:00"),
        "2025-01-30T00:00:00.1234567Z": at("2025-01-30T00:00:00.123456"),
    }
    invalid = [
        "2025",
        "2025-1-30",
        "2025-02-30",
        "0000-01-01",
        " 2025-01-30",
        "2025-01-30\n",
        None,
    ]
    invalid += [
        "2025-01-30T10:00",
        "2025-01-30T24:00:00",
        "2025-01-30Z",
        "2025-01-30T00:00:00+03",
    ]
    assert_expression_results(
        spark, dates.parse_instant, valid | dict.fromkeys(invalid)
    )


def test_parse_written_date_ignores_utc_offset(spark):
    date_strings = ["31.01.2025", "2025-01-31", "2025-01-31T00:00:00+03:00"]
    valid = dict.fromkeys(date_strings, date(2025, 1, 31))
    invalid = [
        "30.02.2025",
        "1.1.2025",
        "31.01.2025 10:00:00",
        "2025-01-31T25:00:00",
        "",
    ]
    assert_expression_results(
        spark, dates.parse_written_date, valid | dict.fromkeys(invalid)
    )


def test_utc_date_floors_timestamps_including_pre_epoch(spark):
    cases = {
        "2025-01-30T00:00:00+03:00": date(2025, 1, 29),
        "2025-01-30T23:59:59.999999Z": date(2025, 1, 30),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
    }
    assert_expression_results(spark, dates.utc_date, cases, "timestamp")


def test_timestamp_arithmetic_and_formatting_ignore_session_timezone_dst(spark):
    cases = {"2024-03-11T02:30:00.9Z": "2024-03-10T02:30:00+00:00"}
    assert_expression_results(
        spark,
        lambda x: dates.format_iso_timestamp(dates.add_duration(x, -timedelta(1))),
        cases,
        "timestamp",
    )


def test_parse_decimal_preserves_precision(spark):
    valid = {
        " 1.5 ": Decimal("1.5"),
        "-1.23456789012345678901E2": Decimal("-123.456789012345678901"),
        "0.0000000000000000005": Decimal("1e-18"),
        "99999999999999999999": Decimal("99999999999999999999"),
        "1e-999999999": 0,
        "0e400": 0,
    }
    invalid = ["", "1e20", "-1e999999999", "NaN", "1,5", "1d", "0x10", "1\n", "١", "1e"]
    assert_expression_results(
        spark, numbers.parse_decimal, valid | dict.fromkeys(invalid)
    )


def test_parse_local_decimal_handles_thousands_separator_and_decimal_comma(spark):
    valid = {"12.345,67": Decimal("12345.67"), "1.5": 15, "-0,48": Decimal("-0.48")}
    invalid = ["", ".", "1,2,3", "1e3", " 1", "100.000.000.000.000.000.000"]
    assert_expression_results(
        spark, numbers.parse_local_decimal, valid | dict.fromkeys(invalid)
    )


def test_to_mart_scale_truncates_toward_zero(spark):
    cases = {
        "0.12345678906": Decimal("0.123456789"),
        "-0.12345678906": Decimal("-0.123456789"),
        "99999999999999999999.999999999999999999": Decimal(
            "99999999999999999999.9999999999"
        ),
        None: None,
    }
    assert_expression_results(spark, numbers.to_mart_scale, cases, "decimal(38,18)")


def test_exact_difference_preserves_scale_and_returns_null_on_overflow(spark):
    one = lit(1).cast("decimal(38,10)")
    cases = {"1.0000000001": Decimal("1e-10"), "5e27": 5 * 10**27 - 1, None: None}
    nines = "9" * 27
    cases[f"{nines}9.0000000001"] = Decimal(f"{nines}8.0000000001")
    cases[f"-{nines}8.9999999999"] = Decimal(f"-{nines}9.9999999999")
    cases[f"-{nines}9.5"] = None
    assert_expression_results(
        spark,
        lambda amount: numbers.exact_difference(amount, one),
        cases,
        "decimal(38,10)",
    )


def test_split_fields_ignores_delimiters_inside_quotes(spark):
    cases = {
        'a;"b;c";': ["a", "b;c", ""],
        '"say ""x""";""': ['say "x"', ""],
        '"a;b': ['"a', "b"],
    }
    assert_expression_results(
        spark, lambda line: delimited.split_fields(line, ";"), cases
    )
    assert_expression_results(
        spark, lambda line: delimited.split_fields(line, "|"), {"a|b;c": ["a", "b;c"]}
    )
    with pytest.raises(ValueError, match="one character"):
        delimited.split_fields(lit(""), "||")


def test_split_lines_drops_empty_lines_and_byte_order_mark(spark):
    assert_expression_results(
        spark, delimited.split_lines, {"\ufeff\r\na\r\n\n \nb": ["a", " ", "b"], "": []}
    )
