"""Null imputation and outlier handling based on per-group statistics."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from towerline.functions.numbers import truncate_toward_zero
from towerline.operators.groups import GroupedRows, Quantiles

IQR_MULTIPLIER = 1.5


def _with_means(groups: GroupedRows, columns: Sequence[str]) -> GroupedRows:
    """Add ``<column>_mean`` for each column that doesn't already have one."""
    missing = [name for name in columns if f"{name}_mean" not in groups.columns]
    return (
        groups.attach(**{f"{name}_mean": F.avg(name) for name in missing})
        if missing
        else groups
    )


def impute_group_mean(groups: GroupedRows, columns: Sequence[str]) -> GroupedRows:
    """Replace nulls with the group mean.

    Imputation doesn't change the mean, which is kept in ``<column>_mean``. All-null groups
    stay null.
    """
    imputed = {name: F.coalesce(name, f"{name}_mean") for name in columns}
    return _with_means(groups, columns).apply(lambda df: df.withColumns(imputed))


def flag_iqr_outliers(
    groups: GroupedRows, columns: Sequence[str], factor: float = IQR_MULTIPLIER
) -> GroupedRows:
    """Add ``<column>_outlier``: whether the value is above its group's Q3 + factor * (Q3 - Q1)."""
    quartiles = {
        f"_{name}_quartiles": Quantiles(name, (0.25, 0.75)) for name in columns
    }

    def exceeds_upper_fence(name: str) -> Column:
        q1, q3 = (F.col(f"_{name}_quartiles")[index] for index in (0, 1))
        return F.col(name) > q3 + factor * (q3 - q1)

    flags = {f"{name}_outlier": exceeds_upper_fence(name) for name in columns}
    return groups.attach(**quartiles).apply(
        lambda df: df.withColumns(flags).drop(*quartiles)
    )


def replace_iqr_outliers(
    groups: GroupedRows,
    columns: Sequence[str],
    factor: float = IQR_MULTIPLIER,
    whole_units: float | None = None,
) -> GroupedRows:
    """Replace values above the upper IQR fence with the group mean, which includes the outliers.

    If ``whole_units`` is given, the mean is truncated toward zero to a multiple of it.
    """

    def replace_outlier(name: str) -> Column:
        mean = F.col(f"{name}_mean")
        if whole_units is not None:
            mean = truncate_toward_zero(mean / whole_units) * whole_units
        return F.when(F.col(f"{name}_outlier"), mean).otherwise(F.col(name))

    replacements = {name: replace_outlier(name) for name in columns}
    temp_cols = [
        f"{name}_{suffix}" for name in columns for suffix in ("mean", "outlier")
    ]
    flagged = flag_iqr_outliers(_with_means(groups, columns), columns, factor)
    return flagged.apply(lambda df: df.withColumns(replacements).drop(*temp_cols))


def mask_above_quantile(
    groups: GroupedRows, column: str, fraction: float
) -> GroupedRows:
    """Set values above their group's quantile to null and add it as ``limit_<column>``."""
    value = F.col(column)
    limit = F.col("_quantiles")[0]
    masked = {f"limit_{column}": limit, column: F.when(value <= limit, value)}
    return groups.attach(_quantiles=Quantiles(column, (fraction,))).apply(
        lambda df: df.withColumns(masked).drop("_quantiles")
    )
