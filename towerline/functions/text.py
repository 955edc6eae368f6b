"""String normalization and key construction."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from towerline.functions.columns import ColumnOrName, as_column

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
NON_ALPHANUMERIC_PATTERN = "[^A-Za-z0-9]+"
# Replaces each run of non-alphanumeric characters in a link's join key.
KEY_SEPARATOR = "&1&"


def strip_whitespace(text: ColumnOrName) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: ColumnOrName) -> Column:
    text = as_column(text)
    return F.when(text != "", text)


def normalize_alphanumeric(text: ColumnOrName) -> Column:
    """Remove everything except ASCII letters and digits, and lowercase the result."""
    return F.lower(F.regexp_replace(text, NON_ALPHANUMERIC_PATTERN, ""))


def strip_domain(hostname: ColumnOrName) -> Column:
    """Remove the domain from a hostname."""
    return F.substring_index(hostname, ".", 1)


def clean_device(name: ColumnOrName) -> Column:
    return strip_whitespace(F.lower(name))


def clean_port(name: ColumnOrName) -> Column:
    """Lowercase and trim a port name, removing apostrophes that spreadsheets prepend to text."""
    return strip_whitespace(F.replace(F.lower(name), F.lit("'")))


def link_key(device: ColumnOrName, port: ColumnOrName) -> Column:
    """Build a readable join key that normalizes spelling variants; null if either input is null.

    Device ``Core-R1`` with port ``Te 0/1`` gives ``corer1te0&1&1``.
    """
    raw_key = F.concat(
        normalize_alphanumeric(F.lower(device)), F.replace(clean_port(port), F.lit(" "))
    )
    return F.regexp_replace(raw_key, NON_ALPHANUMERIC_PATTERN, KEY_SEPARATOR)


def record_id(*parts: ColumnOrName) -> Column:
    """Build a composite ID by casting the parts to strings and joining them with dashes."""
    return F.concat_ws("-", *(as_column(part).cast("string") for part in parts))


def rows_to_json(columns: Iterable[str]) -> Column:
    """Serialize the given columns to one JSON object per row, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
