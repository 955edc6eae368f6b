"""Helpers for functions that take either a column or its name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column name so it resolves even with dots, spaces or brackets."""
    return "`" + name.replace("`", "``") + "`"
