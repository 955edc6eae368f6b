"""Element listings: downloaded text files with six unquoted, semicolon-separated fields per line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerline.operators.cleaning import first_failed_check
from towerline.operators.combine import deduplicate_then_select
from towerline.operators.costly import with_pushdown_barrier
from towerline.sources.deliveries import scan_with_path_fields

LISTING_NAME_PATTERN = r"^elements_\d+_\d{8}\.txt\z"
FIELDS_PER_LINE = 6
# A shorter download is an error page, not a listing.
MIN_LINES = 10
LISTING_HEADER_MAP = {
    "Equipo": "equipo",
    "Puerta": "puerta",
    "Descripcion": "descripcion",
    "Pestana": "pestana",
}

_DELIVERY_COLUMNS = ("file_name", "landed_at", "listing_day")


def with_listing_fields(deliveries_df: DataFrame) -> DataFrame:
    """Filter to element listings and add their ``listing_day`` (``yyyyMMdd``)."""
    return scan_with_path_fields(
        deliveries_df, LISTING_NAME_PATTERN, {"listing_day": 3}
    )


def read_ragged_listing(listings_df: DataFrame) -> DataFrame:
    """Parse each listing into ``header`` and ``lines``, with a ``reason`` if it fails validation."""
    text = F.try_validate_utf8(F.col("file_bytes").cast("string"))
    parsed_df = listings_df.select(
        *_DELIVERY_COLUMNS, F.split(text, "\n").alias("lines")
    ).withColumn("header", F.split(F.get("lines", 0), ";"))
    rejection_reason = first_failed_check(
        not_utf8=F.col("lines").isNotNull(),
        too_short=F.size("lines") >= MIN_LINES,
        malformed_header=F.size("header") == FIELDS_PER_LINE,
        repeated_heading=F.size(F.array_distinct("header")) == FIELDS_PER_LINE,
        missing_heading=F.size(
            F.array_except(F.lit(list(LISTING_HEADER_MAP)), "header")
        )
        == 0,
    )
    return with_pushdown_barrier(
        parsed_df.withColumn("reason", rejection_reason), "reason"
    )


def rejected_listings(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        *_DELIVERY_COLUMNS, "reason"
    )


def extract_listing_elements(parsed_df: DataFrame) -> DataFrame:
    """Return one row per distinct well-formed line of each valid listing."""
    data_lines = F.slice("lines", 2, F.size("lines"))
    lines_df = (
        parsed_df.filter(F.col("reason").isNull())
        .select(*_DELIVERY_COLUMNS, "header", F.explode(data_lines).alias("line"))
        .select(*_DELIVERY_COLUMNS, "header", F.split("line", ";").alias("fields"))
        .filter(F.size("fields") == FIELDS_PER_LINE)
    )
    field_cols = [
        F.element_at(
            "fields", F.array_position("header", header_name).cast("int")
        ).alias(name)
        for header_name, name in LISTING_HEADER_MAP.items()
    ]
    return deduplicate_then_select(lines_df, [*_DELIVERY_COLUMNS, *field_cols])
