"""Exact decimal parsing and arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    ceil,
    coalesce,
    col,
    concat,
    floor,
    get,
    lit,
    regexp_substr,
    shiftright,
    sort_array,
    translate,
    try_divide,
    try_subtract,
    when,
    zeroifnull,
)

from gasday.functions.basics import let
from gasday.schemas import MART_DECIMAL, MART_SCALE, RAW_DECIMAL

_DECIMAL_PATTERN = r"[+-]?(\d++\.?\d*+|\.\d++)"
_EXPONENT_PATTERN = r"[eE][+-]?\d++"
_NON_FINITE = ("NaN", "Infinity", "-Infinity")
# At precision 38 Spark reduces the scale by one to fit a carry. Precision 37 preserves the scale.
_ADDEND_TYPE = f"decimal(37,{MART_SCALE})"


def parse_decimal(text: Column) -> Column:
    """Parse a decimal, rounding half up to 18 places. Return null if invalid or it reaches 1e20.

    An exponent and surrounding spaces are allowed. Scientific notation is range-checked as a double
    first, since expanding an exponent like e-999999999 digit by digit would stall the task.
    """
    parsed = text.try_cast(RAW_DECIMAL)
    magnitude = F.abs(text.try_cast("double"))
    scientific = when(magnitude < 1e-19, lit(0).cast(RAW_DECIMAL)).when(
        magnitude < 1e21, parsed
    )
    return when(text.rlike(rf"\A *{_DECIMAL_PATTERN} *\z"), parsed).when(
        text.rlike(rf"\A *{_DECIMAL_PATTERN}{_EXPONENT_PATTERN} *\z"), scientific
    )


def is_numeric(text: Column) -> Column:
    """Check whether text is a floating-point literal, even one that no decimal type can hold."""
    return text.rlike(rf"\A *{_DECIMAL_PATTERN}({_EXPONENT_PATTERN})? *\z") | text.isin(
        *_NON_FINITE
    )


def parse_local_decimal(text: Column) -> Column:
    """Parse a decimal-comma number, e.g. 12.345,67 as 12345.67. Return null if invalid."""
    normalized = translate(text, ",.", ".")
    return regexp_substr(normalized, lit(rf"\A{_DECIMAL_PATTERN}\z")).try_cast(
        RAW_DECIMAL
    )


def to_mart_scale(amount: Column) -> Column:
    """Truncate a raw measure toward zero to the mart's scale. A plain cast would round it."""
    truncated = when(amount < 0, ceil(amount, MART_SCALE)).otherwise(
        floor(amount, MART_SCALE)
    )
    return truncated.cast(MART_DECIMAL)


def exact_difference(left: Column, right: Column) -> Column:
    """Return `left - right` for mart decimals without precision loss, or null on overflow.

    Amounts that leave no room for a carry digit are subtracted as unscaled integers.
    """

    def to_unscaled(amount: Column) -> Column:
        integer_part = when(amount < 0, ceil(amount)).otherwise(floor(amount))
        return integer_part * 10**MART_SCALE + (amount % 1 * 10**MART_SCALE).cast(
            "bigint"
        )

    unscaled_diff = try_subtract(to_unscaled(left), to_unscaled(right)).cast("string")
    return coalesce(
        left.try_cast(_ADDEND_TYPE) - right.try_cast(_ADDEND_TYPE),
        concat(unscaled_diff, lit(f"e-{MART_SCALE}")).try_cast(MART_DECIMAL),
    )


def exact_array_sum(amounts: Column) -> Column:
    """Sum an array of mart decimals, ignoring nulls. Return null if all elements are null."""
    return aggregate(
        array_compact(amounts),
        lit(None).cast(MART_DECIMAL),
        lambda acc, amount: zeroifnull(acc).cast(_ADDEND_TYPE)
        + amount.cast(_ADDEND_TYPE),
    )


def percent_change(amount: Column, base: Column) -> Column:
    """Return the percent change from `base`, or null if either input is null or `base` is zero."""
    return try_divide(
        100 * exact_difference(amount, base).cast("double"), base.cast("double")
    )


def positive_or_null(amount: Column | str) -> Column:
    """Return `amount` as a double if positive, else null, for safe use in logarithms and ratios."""
    amount = col(amount) if isinstance(amount, str) else amount
    return when(amount > 0, amount.cast("double"))


def array_median(values: Column) -> Column:
    """Return the median of a null-free array, averaging the middle two values for even sizes."""

    def compute_median(sorted_values: Column) -> Column:
        size = array_size(sorted_values)
        lower = shiftright(size - 1, 1)
        upper = shiftright(size, 1)
        return (get(sorted_values, lower) + get(sorted_values, upper)) / 2

    return let(sort_array(values), compute_median)
