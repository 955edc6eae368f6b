"""Validation, flattening and deduplication of decoded 5G session messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from towerline.functions.numbers import finite_or_null, or_zero
from towerline.functions.text import record_id
from towerline.functions.times import as_date, format_epoch_millis, from_epoch_millis
from towerline.operators.cleaning import first_failed_check
from towerline.operators.combine import keep_first
from towerline.operators.costly import with_pushdown_barrier

MAX_CELL_DURATION_MS = 50_000_000
# Inclusive epoch-millisecond bounds for the years 1 to 9999.
START_RANGE_MS = (-62_135_596_800_000, 253_402_300_799_999)

HOUR_MS = 3_600_000
# Maximum inactivity gap between segments of the same session.
SESSION_GAP_MS = 30 * 60_000

ARRIVAL_ORDER = ("received_at", "broker_id", "msg_offset")
SEGMENT_KEY = ("imsi", "segment_start_time")

# Schema of the flattened session table.
FLAT_SCHEMA = """
    id string, imsi string, ltestartcellname string, minutesofuse double,
    nrcells_nrcelllabel string, nrcells_medianaveragersrp double, nrcells_durationms bigint,
    nrerab_nruplinkvolumebytes bigint, nrerab_nrdownlinkvolumebytes bigint,
    nrerab_nraverageuplinkthroughput double, nrerab_nraveragedownlinkthroughput double,
    nrerab_lteaverageuplinkthroughput double, nrerab_lteaveragedownlinkthroughput double,
    nrerab_overallaverageuplinkthroughput double, nrerab_overallaveragedownlinkthroughput double,
    date_starttime string, broker_id string
"""
FLAT_COLUMNS = tuple(column.split()[0] for column in FLAT_SCHEMA.split(","))


def validate_sessions(
    records: DataFrame, max_cell_ms: int = MAX_CELL_DURATION_MS
) -> DataFrame:
    """Add ``reject_reason``, which is null for valid messages.

    The whole message is rejected if any cell's duration exceeds ``max_cell_ms``.
    """
    durations = F.col("nr_cells.duration_ms")
    reason = first_failed_check(
        missing_start_time=F.col("segment_start_time").isNotNull(),
        missing_end_time=F.col("segment_end_time").isNotNull(),
        missing_imsi=F.col("imsi").isNotNull(),
        missing_anchor_cell=F.col("lte_start_cell_name").isNotNull(),
        impossible_start_time=F.col("segment_start_time").between(*START_RANGE_MS),
        no_5g_cells=F.size(durations) > 0,
        malformed_anchor_cell=F.col("lte_start_cell_name").rlike(r"^\d\d"),
        malformed_imsi=F.col("imsi").rlike(r"^\d"),
        cell_duration_too_long=or_zero(F.array_max(durations)) <= max_cell_ms,
    )
    return records.withColumn("reject_reason", reason)


def filter_accepted_sessions(records: DataFrame) -> DataFrame:
    """Return valid messages, including duplicates, with the UTC start date as ``session_date``."""
    valid = (
        validate_sessions(records)
        .filter(F.col("reject_reason").isNull())
        .drop("reject_reason")
    )
    # The barrier stops the optimizer from moving date arithmetic ahead of the start-time range check.
    with_barrier = with_pushdown_barrier(valid, "segment_start_time")
    return with_barrier.withColumn(
        "session_date", as_date(from_epoch_millis("segment_start_time"))
    )


def deduplicate_segments(records: DataFrame) -> DataFrame:
    """Keep the earliest accepted message for each subscriber and segment."""
    return keep_first(filter_accepted_sessions(records), SEGMENT_KEY, ARRIVAL_ORDER)


def _flatten_element_fields(
    records: DataFrame, array_column: str, element: Column
) -> dict[str, Column]:
    """Map flattened column names to an array element's fields, filling nulls with 0 or ``""``."""

    def fill_nulls(field: StructField) -> Column:
        value = element[field.name]
        if field.dataType == StringType():
            return F.coalesce(value, F.lit(""))
        return or_zero(
            finite_or_null(value) if field.dataType == DoubleType() else value
        )

    return {
        "_".join(
            name.replace("_", "") for name in (array_column, field.name)
        ): fill_nulls(field)
        for field in records.schema[array_column].dataType.elementType.fields
    }


def flatten_sessions(accepted: DataFrame) -> DataFrame:
    """Explode to one row per message and visited cell, adding ``FLAT_COLUMNS`` and ``cell_position``.

    The first bearer's metrics are assigned only to the first cell to avoid double counting.
    """
    bearer = F.when(F.col("cell_position") == 0, F.get("nr_erab", 0))
    exploded = accepted.select(
        "*", F.posexplode("nr_cells").alias("cell_position", "_cell")
    )
    return (
        exploded.withColumn("_bearer", bearer)
        .withColumns(
            {
                "ltestartcellname": F.col("lte_start_cell_name"),
                "minutesofuse": or_zero(finite_or_null("minutes_of_use")),
                **_flatten_element_fields(accepted, "nr_cells", F.col("_cell")),
                **_flatten_element_fields(accepted, "nr_erab", F.col("_bearer")),
                "date_starttime": format_epoch_millis("segment_start_time"),
            }
        )
        .withColumn("id", record_id("nrcells_nrcelllabel", *SEGMENT_KEY))
        .drop("nr_cells", "nr_erab", "_cell", "_bearer")
    )


def build_cell_rows(records: DataFrame) -> DataFrame:
    """Flatten all valid messages into one row per visited cell."""
    return flatten_sessions(filter_accepted_sessions(records))


def deduplicate_cell_rows(cell_rows: DataFrame) -> DataFrame:
    """Keep the first flattened row per ``id``, ordered by arrival and then by cell position."""
    return keep_first(cell_rows, ["id"], [*ARRIVAL_ORDER, "cell_position"])
