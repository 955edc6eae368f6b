"""Projections and filters shared across feeds."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerline.functions.columns import quoted
from towerline.functions.numbers import finite_or_null, parse_number, truncate_to


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def first_failed_check(**checks: Column) -> Column:
    """Return the name of the first check that is false or null, or null if all checks pass."""
    return F.coalesce(
        *(F.when(~check.eqNullSafe(True), name) for name, check in checks.items())
    )


def select_and_rename(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Select and rename columns, quoting source names so they may contain special characters."""
    return df.select(*(F.col(quoted(old)).alias(new) for old, new in names.items()))


def drop_null_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of the given columns (all columns by default)."""
    names = df.columns if columns is None else columns
    return df.filter(all_of(F.col(quoted(name)).isNotNull() for name in names))


def drop_sentinel(df: DataFrame, columns: Sequence[str], sentinel: str) -> DataFrame:
    """Drop rows in which any of the columns equals ``sentinel``. Nulls are kept."""
    return df.filter(all_of(~F.col(name).eqNullSafe(sentinel) for name in columns))


def coerce_numeric(
    df: DataFrame, columns: Iterable[str], strict: bool = False
) -> DataFrame:
    """Cast columns to finite doubles. Invalid values become null, or fail the job if ``strict``."""
    dtypes = dict(df.dtypes)

    def coerce_column(name: str) -> Column:
        value = F.col(quoted(name))
        number = (
            parse_number(value)
            if dtypes[name] == "string"
            else finite_or_null(value.cast("double"))
        )
        if not strict:
            return number
        error = F.raise_error(
            F.concat(F.lit(f"{name} is not a number: "), value.cast("string"))
        )
        return F.when(value.isNotNull(), F.coalesce(number, error))

    return df.withColumns({name: coerce_column(name) for name in columns})


def cast_to_integers(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Truncate double columns toward zero to integer types. Out-of-range values become null."""
    return df.withColumns(
        {name: truncate_to(name, dtype) for name, dtype in dtypes.items()}
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace nulls with per-column default values."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(default)) for name, default in defaults.items()}
    )


def handle_negatives(
    df: DataFrame, columns: Iterable[str], mode: Literal["null", "zero"]
) -> DataFrame:
    """Replace negative readings, which are caused by counter resets, with null or zero."""
    replacement = {"null": None, "zero": 0.0}[mode]
    return df.withColumns(
        {
            name: F.when(F.col(name) < 0, replacement).otherwise(F.col(name))
            for name in columns
        }
    )


def filter_equals(df: DataFrame, **values: Any) -> DataFrame:
    """Keep rows in which every named column has the given value."""
    return df.filter(all_of(F.col(name) == value for name, value in values.items()))


def filter_matching_any(
    df: DataFrame, column: str, patterns: Iterable[str]
) -> DataFrame:
    """Keep rows in which the lowercased column matches at least one regex."""
    return df.filter(
        F.lower(column).rlike("|".join(f"(?:{pattern})" for pattern in patterns))
    )


def exclude_matching(df: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Drop rows in which any of the given columns is null or matches its regex."""
    return df.filter(
        all_of(~F.col(name).rlike(pattern) for name, pattern in patterns.items())
    )
