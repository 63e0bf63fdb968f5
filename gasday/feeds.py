"""Feed declarations: which keys a feed sends, and which table columns they fill."""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum

# The columns that ingest itself puts next to a feed's fields.
RESERVED_COLUMNS = {
    *("id", "market_id", "gas_day", "created_dt", "load"),
    *("response_id", "feed", "received_at", "item", "item_index", "status", "content"),
}


class FieldType(Enum):
    """What a field may hold. The value is the type of its table column."""

    DECIMAL = "decimal(38,18)"
    INTEGER = "int"
    STRING = "string"
    BOOLEAN = "boolean"
    INSTANT = "timestamp"


@dataclass(frozen=True)
class Field:
    """One key of a record. A required key must be present, but its value may be null."""

    key: str
    column: str
    type: FieldType = FieldType.DECIMAL
    required: bool = True


@dataclass(frozen=True)
class Feed:
    """A daily series. Every record names its day under `day_key`, which fills `gas_day`."""

    name: str
    day_key: str
    fields: tuple[Field, ...]

    def __post_init__(self) -> None:
        columns = {column.lower() for column in self.columns}
        if len(columns) < len(self.fields):
            raise ValueError(f"feed {self.name!r} fills a column twice: {self.columns}")
        if taken := columns & RESERVED_COLUMNS:
            raise ValueError(
                f"feed {self.name!r} fills reserved columns: {sorted(taken)}"
            )

    @property
    def keys(self) -> tuple[str, ...]:
        return (self.day_key, *(field.key for field in self.fields))

    @property
    def required_keys(self) -> tuple[str, ...]:
        return (self.day_key, *(field.key for field in self.fields if field.required))

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(field.column for field in self.fields)

    @property
    def table(self) -> str:
        return f"raw_{self.name}"

    def extended(self, *fields: Field) -> Feed:
        return replace(self, fields=(*self.fields, *fields))


# The JSON keys of the market data service, and the raw table columns they are stored under.
PRICES = Feed(
    name="prices",
    day_key="date",
    fields=(
        Field("grfEur", "ref_price_eur_tcm"),
        Field("grfTl", "ref_price_tl_tcm"),
        Field("grfUsd", "ref_price_usd_tcm"),
        Field("grfUsdMmBtu", "ref_price_usd_mmbtu"),
    ),
)
VOLUMES = Feed(
    name="volumes", day_key="gasDay", fields=(Field("tradeVolume", "trade_volume"),)
)
FEEDS = (PRICES, VOLUMES)

EURO, LIRA, DOLLAR, DOLLAR_MMBTU = PRICES.columns
(VOLUME,) = VOLUMES.columns
MEASURES = (*PRICES.columns, VOLUME)
MART_PRICES = (EURO, LIRA, DOLLAR)
MART_MEASURES = (*MART_PRICES, VOLUME)


def get_distinct_fields(feeds: tuple[Feed, ...]) -> list[Field]:
    """One field for each column that any of the feeds fills, in declaration order."""
    by_column: dict[str, Field] = {}
    for field in (field for feed in feeds for field in feed.fields):
        if by_column.setdefault(field.column, field).type is not field.type:
            raise ValueError(
                f"the feeds disagree on the type of column {field.column!r}"
            )
    return list(by_column.values())
