"""A small dataset dense in edge cases: ties, nulls, duplicates and boundary values.

All data is synthetic, including the deliberately malformed response bodies and export files.
"""

from __future__ import annotations

import json
import math
import random
import uuid
from datetime import date, datetime, timedelta

from gasday.feeds import FEEDS, MART_MEASURES, PRICES, VOLUMES, Feed
from tests.support import Record, at, mart_row, response_row, run_row

MARKETS = [-5, 0, 1, 1, 1, 1, 2, 3, 4, 5, 6, 2**62]
ZONES = [
    "Europe/Istanbul",
    "America/Chicago",
    "Pacific/Kiritimati",
    None,
    "unset",
    "+03:00",
    "utc",
]
AMOUNTS = [
    None,
    0,
    5,
    5,
    5,
    "5.2",
    7,
    -3,
    "0.12345678906",
    "-0.12345678906",
    "1e-18",
    "98765.4321",
]
# Dates around year and month boundaries, a leap day, and the start of US daylight saving time.
DAYS = [
    first + timedelta(days=offset)
    for first in (
        date(2024, 2, 7),
        date(2024, 2, 27),
        date(2024, 3, 9),
        date(2024, 12, 29),
    )
    for offset in range(5)
] + [date(2025, 1, 28) + timedelta(days=offset) for offset in range(9)]
HOURS = [0, 0, 5, 9, 21, 21, 23.9999999997]
LOAD_TIMES = [
    at(text)
    for text in (
        "2024-03-10T10:30",
        "2024-12-31T23:59:59.999999",
        "2025-01-01T00:00",
        "2025-01-15T00:00",
        "2025-02-03T09:00",
        "2025-02-03T09:00:00.000001",
        "2025-02-03T09:20",
        "2025-02-03T09:40",
        "2025-02-03T10:00",
        "2025-02-07T01:00",
    )
]
BAD_BODIES = [
    None,
    "",
    " ",
    "<html>",
    "[]",
    "null",
    '{"items":',
    '{"items":{}}',
    '{"items":[]} x',
]
BAD_VALUES = ["", "x", "NaN", 1e25, [1], True, "1.234,5"]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[Record]]:
    rng = random.Random(seed)
    runs = [_random_run(rng, run_id) for run_id in range(60)]
    responses = [
        _random_response(rng, response_id, rng.choice(runs))
        for response_id in range(400)
    ]
    exports = [_random_export(rng, export_id) for export_id in range(80)]
    return {
        "markets": [
            _random_market(rng, market)
            for market in (-5, 0, 1, 2, 3, 4, *range(10, 23))
        ],
        "load_runs": runs,
        "feed_responses": responses + rng.choices(responses, k=60),
        "feed_exports": exports + rng.choices(exports, k=10),
        "raw_prices": [_random_raw_row(rng, PRICES, MARKETS[1:]) for _ in range(900)],
        "raw_volumes": [
            _random_raw_row(rng, VOLUMES, MARKETS[:-2]) for _ in range(700)
        ],
        "mart_rows": [_random_mart_row(rng) for _ in range(500)]
        + _generate_correlated_series(rng),
    }


def _random_market(rng: random.Random, market: int) -> Record:
    return {
        "market_id": market,
        "market_name": rng.choice([None, "Zünvor", "North"]),
        "hub_id": rng.choice([None, 1, 1, 1, 1, 2]),
        "area": rng.choice([None, "Coast", "Coast ", "COAST"]),
        "time_zone": rng.choice(ZONES),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    return at(rng.choice(DAYS).isoformat()) + timedelta(hours=rng.choice(HOURS))


def _random_raw_row(rng: random.Random, feed: Feed, markets: list[int]) -> Record:
    use_default_amount = rng.random() < 0.5
    return {
        "id": str(uuid.UUID(int=rng.getrandbits(128))),
        "market_id": rng.choice(markets),
        "gas_day": _random_timestamp(rng),
        "created_dt": rng.choice(LOAD_TIMES),
        **{
            column: 5 if use_default_amount else rng.choice(AMOUNTS)
            for column in feed.columns
        },
    }


def _random_mart_row(rng: random.Random) -> Record:
    market = rng.choice(MARKETS[:-3])
    amounts = [None, None, 0, 5, 7, -3, "0.1234567891", "123456.0000000001"]
    return {
        "market_id": market,
        "gas_day": rng.choice(DAYS),
        "ts": rng.choice(LOAD_TIMES[: 5 + abs(market)]).replace(microsecond=0),
        **{measure: rng.choice(amounts) for measure in MART_MEASURES},
    }


def _generate_correlated_series(rng: random.Random) -> list[Record]:
    """Generate market prices from one random walk plus varying noise; the last two are constant."""
    rows = [mart_row("2025-01-31", 5, market=30)]
    walk = 0.0
    for offset in range(80):
        day = date(2024, 12, 1) + timedelta(days=offset)
        walk = walk + rng.gauss(0, 0.02)
        for market in range(10, 22):
            price = 100 * math.exp(walk + rng.gauss(0, 0.0015 * (market - 9)))
            price = rng.choices([round(price, 2), None, 0, 1000], [94, 3, 2, 1])[0]
            volume = rng.choices([rng.randint(1, 99), None, 0], [90, 7, 3])[0]
            if market >= 20:
                price = "0.1"
                volume = 3 if market == 20 else volume
            if rng.random() < 0.93:
                rows.append(mart_row(day, price, volume, market))
    return rows


def _random_run(rng: random.Random, run_id: int) -> Record:
    offset = timedelta(days=rng.randrange(9), seconds=rng.choice([0, 0.5]))
    start = at("2025-01-28T09:00") + offset
    duration = timedelta(days=rng.choice([-1, 0, 1, 1, 1, 1, 1, 1, 1e-6, 30, 40.73]))
    return run_row(
        run_id,
        rng.choice([*MARKETS, 7]),
        interval_start=start,
        interval_end=start + duration,
        force_backfill=rng.choice([None, False, False, False, False, True]),
    )


def _random_item(rng: random.Random, feed: Feed) -> object:
    timestamp = _random_timestamp(rng)
    day = rng.choice(
        [
            timestamp.isoformat(),
            f"{timestamp:%F}",
            f"{timestamp:%F %T}",
            f"{timestamp:%FT%T}+03:00",
        ]
    )
    valid_values = [None, 5, 5, 7, " 5.2 ", "-1.23456789012e-1"]
    item = {
        feed.day_key: day,
        **{field.key: rng.choice(valid_values) for field in feed.fields},
    }
    extras = {
        "revision": [1, None, "1", 1.0, 2**31],
        "note": [" Ünï ", None, 1e25],
        " a.b": [{}],
    }
    item |= {
        key: rng.choice(options)
        for key, options in extras.items()
        if rng.random() < 0.15
    }
    key = rng.choice(feed.keys)
    malformed_items = [
        rng.choice([None, 42, [], json.dumps(item)]),
        {name.upper() if name == key else name: value for name, value in item.items()},
        item | {key: rng.choice(BAD_VALUES)},
        item | {feed.day_key: rng.choice([None, "2025", "2025-02-30", "2025-01-01\n"])},
    ]
    return rng.choice(malformed_items) if rng.random() < 0.1 else item


def _random_response(rng: random.Random, response_id: int, run: Record) -> Record:
    feed = rng.choice(FEEDS)
    body = json.dumps(
        {"items": [_random_item(rng, feed) for _ in range(rng.randrange(4))]}
    )
    delay = timedelta(
        minutes=15 * rng.randrange(20), microseconds=rng.choice([0, 0, 1])
    )
    return response_row(
        response_id,
        rng.choices([feed.name, "Prices"], [30, 1])[0],
        rng.choice(BAD_BODIES) if rng.random() < 0.25 else body,
        run_id=rng.choices([run["run_id"], 999], [30, 1])[0],
        market_id=rng.choices([run["market_id"], 3], [30, 1])[0],
        received_at=at("2025-02-03T08:00") + delay,
        http_status=rng.choice([200, 200, 199, 299, 300, None]),
    )


def _random_export(rng: random.Random, export_id: int) -> Record:
    feed = rng.choice(FEEDS)
    keys = rng.sample([*feed.keys, "note"], len(feed.keys) + 1)

    def random_cell(key: str) -> str:
        day = rng.choice(DAYS)
        if rng.random() < 0.03:
            return rng.choice(
                ["", "30.02.2025x", "1,2,3", "1e5", "1" + "0" * 20, "5;5"]
            )
        if key == feed.day_key:
            return rng.choice([f"{day:%d.%m.%Y}", f'"{day}"', f"{day}T23:30:00-06:00"])
        return rng.choice(
            ['"a;b"', "", '"x""y"'] if key == "note" else ["5", '"5,2"', "-1.5"]
        )

    header = ";".join(key.upper() if rng.random() < 0.03 else key for key in keys)
    lines = [";".join(map(random_cell, keys)) for _ in range(rng.randrange(5))]
    bom = rng.choice(["", "\ufeff"])
    line_ending = rng.choice(["\n", "\r\n", "\n\n"])
    content = bom + line_ending.join([header, *lines])
    return {
        "export_id": export_id,
        "market_id": rng.choice(MARKETS),
        "feed": rng.choices([feed.name, "other"], [30, 1])[0],
        "received_at": rng.choice(LOAD_TIMES[:2]),
        "content": rng.choices([content, None, ""], [30, 1, 1])[0],
    }
