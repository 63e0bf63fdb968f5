"""Tests for JSON response validation. Malformed bodies are synthetic."""

import json
import re
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gasday.feeds import FEEDS, VOLUMES, Feed, Field, FieldType
from gasday.operators.responses import parse_responses
from tests.support import at, make_df, collect_records, response_row


def parse_response_bodies(spark, bodies, feed="volumes", feeds=FEEDS):
    rows = [
        response_row(response_id, feed, body) for response_id, body in enumerate(bodies)
    ]
    parsed_df = parse_responses(make_df(spark, "feed_responses", rows), feeds)
    return collect_records(parsed_df.orderBy("response_id"))


def parse_items(spark, items, feed=VOLUMES):
    (response,) = parse_response_bodies(
        spark, ['{"items":[' + ",".join(items) + "]}"], feed.name, (feed,)
    )
    return response["items"]


def make_volume_json(raw_value):
    return '{"gasDay":"2025-01-30","tradeVolume":' + raw_value + "}"


def test_validates_response_envelopes(spark):
    cases = {
        None: "no_body",
        "": "no_body",
        " ": "not_json",
        "<html>": "not_json",
        '{"items":[': "not_json",
        '{"items":[]} x': "not_json",
        '{"items":[]}]': "not_json",
        '{"items":[]},{"items":[]}': "not_json",
        "{'items':[]}": "not_json",
        '{"items":[NaN]}': "not_json",
        '{"items":[01e5]}': "not_json",
        '{1e5:1,"items":[]}': "not_json",
        "null": "no_items",
        "1e5": "no_items",
        '[{"items":[]}]': "no_items",
        '{"Items":[]}': "no_items",
        '{"items":"[]"}': "no_items",
        '{"items":[],"items":null}': "no_items",
        '\n{ "items" : [ ] }\n': "empty",
        '{"items":[' + make_volume_json("1") + ",null]}": "bad_items",
        '{"items":[' + make_volume_json("1") + "]}": "loadable",
    }
    actual = parse_response_bodies(spark, cases)
    assert {row["body"]: row["outcome"] for row in actual} == cases
    assert [row["outcome"] for row in actual if row["accepted"]] == [
        "empty",
        "loadable",
    ]


def test_rejects_unknown_feed(spark):
    (row,) = parse_response_bodies(spark, ['{"items":[]}'], feed="Volumes")
    assert (row["outcome"], row["accepted"]) == ("unknown_feed", False)


def test_item_status_reports_first_validation_error(spark):
    cases = {
        "null": "not_object",
        json.dumps(make_volume_json("1")): "not_object",
        '{"gasDay":"junk"}': "missing_key",
        '{"gasDay":"2025-01-30","tradevolume":1}': "missing_key",
        '{"gasDay":null,"tradeVolume":"x"}': "bad_day",
        '{"gasDay":20250130,"tradeVolume":1}': "bad_day",
        **{
            make_volume_json(text): "not_number"
            for text in ('""', '"1.234,5"', "[1]", "true", '"null"')
        },
        **{
            make_volume_json(text): "out_of_range"
            for text in ('"NaN"', '"-Infinity"', "1e20", "-1e400")
        },
        **{
            make_volume_json(text): "valid"
            for text in ("null", '" 1.5 "', '1,"other":{}')
        },
        make_volume_json('"x","tradeVolume":2'): "valid",
        make_volume_json('2,"tradeVolume":"x"'): "not_number",
    }
    assert (
        dict(zip(cases, (item["status"] for item in parse_items(spark, cases))))
        == cases
    )


def test_invalid_items_preserve_raw_content(spark):
    valid_item, invalid_item = parse_items(
        spark, [make_volume_json("1"), make_volume_json("1.50e25")]
    )
    assert (valid_item["content"], invalid_item["content"], invalid_item["record"]) == (
        None,
        make_volume_json("1.50e25"),
        None,
    )


def test_parses_large_body_without_truncation(spark):
    note = json.dumps('a"\\' * 100_000)
    items = parse_items(
        spark,
        [make_volume_json("1")] * 20_000 + [make_volume_json(f'25e-1,"note":{note}')],
    )
    assert sum(item["record"]["trade_volume"] for item in items) == Decimal("20002.5")


JSON_NUMBERS = st.from_regex(
    re.compile(r"-?(0|[1-9][0-9]{0,21})(\.[0-9]{1,45})?([eE][+-]?[0-9]{1,2})?"),
    fullmatch=True,
)
JSON_LIKE_STRINGS = st.text(alphabet='"\\:,]}e1.- ', max_size=12)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.tuples(JSON_NUMBERS, JSON_LIKE_STRINGS), min_size=30, max_size=30))
def test_parsed_json_numbers_match_exact_decimal_arithmetic(spark, cases):
    feed = VOLUMES.extended(Field("note", "note", FieldType.STRING))
    payloads = [
        make_volume_json(f'0,"note":{json.dumps(note)},"tradeVolume":{text}')
        for text, note in cases
    ]
    for (text, note), item in zip(
        cases, parse_items(spark, payloads, feed), strict=True
    ):
        expected = Decimal(text).quantize(
            Decimal("1e-18"), ROUND_HALF_UP, Context(prec=200)
        )
        if expected.copy_abs() < 10**20:
            assert (item["record"]["trade_volume"], item["record"]["note"]) == (
                expected,
                note,
            )
        else:
            assert item["status"] == "out_of_range"


def test_feed_definition_determines_keys_types_and_required_fields(spark):
    feed = Feed(
        "flows",
        "the day",
        (
            Field("n", "count", FieldType.INTEGER),
            Field("a.b", "label", FieldType.STRING, required=False),
            Field("ok", "final", FieldType.BOOLEAN, required=False),
            Field("at", "sent_at", FieldType.INSTANT, required=False),
        ),
    )
    all_fields = '"n":-7,"a.b":" \\u00dc ","ok":true,"at":"2025-01-30 10:00:00"'
    wrong_type_cases = ['"n":1.0', '"n":1e0', '"n":"1"', '"n":2147483648']
    wrong_type_cases += [
        '"n":1,"a.b":1e5',
        '"n":1,"a.b":true',
        '"n":1,"ok":"true"',
        '"n":1,"at":5',
    ]
    json_fragments = [all_fields, '"n":null,"ok":null', '"ok":true', *wrong_type_cases]
    items = parse_items(
        spark,
        ['{"the day":"2025-01-30",' + text + "}" for text in json_fragments],
        feed,
    )

    assert list(items[0]["record"].values())[1:] == [
        -7,
        " Ü ",
        True,
        at("2025-01-30T10:00"),
    ]
    expected_statuses = ["valid", "valid", "missing_key"] + ["wrong_type"] * len(
        wrong_type_cases
    )
    assert [item["status"] for item in items] == expected_statuses


def test_rejects_conflicting_feed_definitions(spark):
    with pytest.raises(ValueError, match="twice"):
        VOLUMES.extended(Field("other", "trade_volume"))
    with pytest.raises(ValueError, match="reserved"):
        VOLUMES.extended(Field("status", "status", FieldType.STRING))
    conflicting_feed = Feed(
        "counted", "day", (Field("n", "trade_volume", FieldType.INTEGER),)
    )
    with pytest.raises(ValueError, match="disagree"):
        parse_response_bodies(spark, [], feeds=(VOLUMES, conflicting_feed))


@pytest.mark.parametrize("as_escape", [False, True])
def test_number_sentinel_in_input_is_treated_as_literal_data(spark, as_escape):
    feed_with_note = VOLUMES.extended(Field("note", "note", FieldType.STRING))
    notes = ["﷐", "a﷐", "﷐n5", "﷐s﷐", "\\﷐", "\\ufdd0"]
    payloads = [
        {"gasDay": "2025-01-30", "tradeVolume": 1e-7, "note": note} for note in notes
    ]
    payloads += [payloads[0] | {"tradeVolume": text} for text in ("﷐5", "﷐n5")]
    items = parse_items(
        spark,
        [json.dumps(item, ensure_ascii=as_escape) for item in payloads],
        feed_with_note,
    )
    assert [item["record"]["note"] for item in items[:-2]] == notes
    assert [item["status"] for item in items[-2:]] == ["not_number"] * 2
    assert [json.loads(item["content"]) for item in items[-2:]] == payloads[-2:]
