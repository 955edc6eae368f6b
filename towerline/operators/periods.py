"""Listing a table's periods, and date filters that allow partition pruning and pushdown."""

from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerline.days import Days

MAX_PERIODS = 100_000
# Maximum number of days worth listing individually in a query plan.
MAX_PUSHDOWN_DAYS = 31


def collect_distinct_periods(df: DataFrame, column: str | Column) -> list[Any]:
    """Collect a table's distinct non-null days, time slots or versions in ascending order.

    The result grows with the time range, not the size of the network. Raises ``ValueError`` if
    there are more than ``MAX_PERIODS`` values.
    """
    periods = df.select(column).dropna().distinct().take(MAX_PERIODS + 1)
    if len(periods) > MAX_PERIODS:
        raise ValueError(
            f"more than {MAX_PERIODS} distinct values of {column}; split the run"
        )
    return sorted(row[0] for row in periods)


def filter_period(df: DataFrame, column: str, days: Days | None) -> DataFrame:
    """Keep rows whose date or timestamp falls within ``days``, or all rows if it is None."""
    if days is None:
        return df
    return df.filter(F.col(column).cast("date").between(days.first, days.last))


def prefilter_by_date_substring(
    df: DataFrame, column: str, prefix: str, days: Days | None
) -> DataFrame:
    """Keep a superset of the rows containing ``prefix`` followed by one of ``days`` (``yyyyMMdd``).

    Unlike a regex, this filter is pushed down to Parquet row groups, file listings and databases.
    """
    if days is None:
        return df.filter(F.col(column).contains(prefix))
    date_strings = {day.isoformat().replace("-", "") for day in days}
    while len(date_strings) > MAX_PUSHDOWN_DAYS:
        date_strings = {date_string[:-1] for date_string in date_strings}
    return df.filter(
        reduce(or_, (F.col(column).contains(prefix + s) for s in sorted(date_strings)))
    )


def _format_date_literals(days: Iterable[date]) -> str:
    """Format dates as SQL literals. ``F.lit`` can't handle very old dates from faulty clocks."""
    return ", ".join(f"DATE '{day.isoformat()}'" for day in days)


def filter_dates(df: DataFrame, column: str, days: Iterable[date]) -> DataFrame:
    """Keep rows whose date column is in ``days``."""
    return df.filter(f"{column} IN ({_format_date_literals(days) or 'null'})")


def date_array(days: Iterable[date]) -> Column:
    return F.expr(f"array({_format_date_literals(days)})").cast("array<date>")
