"""Column functions for validating, parsing and summing numbers, and for looking up labels."""

from collections.abc import Mapping
from itertools import chain
from math import inf
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, lit, when

DECIMAL_NUMBER = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"


def is_finite(column: Column) -> Column:
    """Check that a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(column) < inf


def is_valid_price(*columns: str) -> Column:
    """Check that all columns are finite and positive."""
    condition = lit(True)
    for name in columns:
        condition &= (col(name) > 0) & (col(name) < inf)
    return condition


def parse_double(text: Column) -> Column:
    """Parse a string such as 12, -0.5 or 9.3e-05 as a double, or return null if invalid."""
    return when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def whole_number(text: Column) -> Column:
    """Parse a string such as 100, 100.0 or 1e2 as a bigint; null if fractional or invalid."""
    value = parse_double(text)
    # Cast via decimal to avoid precision loss. Zero bypasses the cast, as it can have any exponent.
    exact_value = when(value == 0, 0).otherwise(
        text.try_cast("decimal(19,0)").try_cast("bigint")
    )
    return when(value % 1 == 0, exact_value)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 if the group has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def sum_where(condition: Column, column: str) -> Column:
    """Sum a column over the rows matching `condition`, returning 0 if none match."""
    return total(when(condition, col(column)))


def lookup(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up `key` in a small constant mapping, returning null if it is missing."""
    return create_map(*map(lit, chain.from_iterable(mapping.items())))[key]


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )
