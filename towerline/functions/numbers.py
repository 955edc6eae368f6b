"""Numeric helpers that treat missing or invalid values as null rather than NaN or an error."""

import math
import operator
from collections.abc import Iterable
from functools import reduce
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from towerline.functions.columns import ColumnOrName, as_column

KILO = 1e3
MEGA = 1e6

DECIMAL_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def or_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal string as a double. Other input (``NIL``, ``1f``) becomes null."""
    text = as_column(text)
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def truncate_to(value: ColumnOrName, integer_type: str) -> Column:
    """Truncate a double toward zero and cast it to ``integer_type``, returning null on overflow."""
    value = as_column(value)
    return F.when(value < 2.0**63, value.try_cast(integer_type))


def truncate_toward_zero(value: Column) -> Column:
    """Truncate a double toward zero without changing its type."""
    return value - value % 1


def scale_rate(
    amount: ColumnOrName, divisor: float, seconds: int | None = None
) -> Column:
    """Convert an amount to a larger unit, and to a per-second rate if ``seconds`` is given."""
    scaled = as_column(amount) / divisor
    return scaled if seconds is None else scaled / seconds


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    denominator = as_column(denominator)
    return F.when(denominator > 0, as_column(numerator) / denominator)


def row_reduce(columns: Iterable[ColumnOrName], how: Literal["sum", "max"]) -> Column:
    """Return the row-wise sum or max, ignoring nulls. All-null rows have sum 0 and max null."""
    if how == "sum":
        return reduce(operator.add, map(or_zero, columns))
    values = [as_column(value) for value in columns]
    return F.greatest(*values) if len(values) > 1 else values[0]


def round_for_ranking(total: ColumnOrName) -> Column:
    """Round a floating-point sum to 40 significant bits (Veltkamp splitting) for ranking.

    The low-order bits of a distributed sum depend on summation order. Dropping them makes
    mathematically equal sums compare equal, so the explicit tie-breaker determines their rank.
    """
    total = as_column(total)
    scaled = total * float(2**13 + 1)
    return F.nanvl(scaled - (scaled - total), total)


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)
