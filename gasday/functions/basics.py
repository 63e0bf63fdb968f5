"""Small helpers for composing column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, lit, transform, when


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark does not eliminate common subexpressions inside array lambdas.
    """
    return transform(array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator so that downstream filters do not recompute it."""
    return explode(array(value))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def total(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp `value` between `low` and `high`, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
