"""Readers for radio counter files: one gzip CSV per host, counter family and period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerline.functions.times import COMPACT_MINUTE_FORMAT, as_date, parse_timestamp
from towerline.operators.cleaning import drop_null_rows
from towerline.operators.costly import with_pushdown_barrier, spread
from towerline.sources import packed_csv
from towerline.sources.deliveries import scan_with_path_fields

COUNTER_FILE_NAME_PATTERN = r"^HOST\d+_pmresult_\d+_(?:15|60)_\d{12}_\d{12}\.csv\.gz\z"
FILE_NAME_FIELD_POSITIONS = {
    "host": 1,
    "family": 3,
    "minutes": 4,
    "period_start": 5,
    "period_end": 6,
}
RECORD_HEADER_MAP = {"Result Time": "result_time", "Object Name": "object_name"}


def with_counter_file_fields(df: DataFrame) -> DataFrame:
    """Filter to counter files and add the fields parsed from ``file_name``.

    Adds ``host``, ``family``, ``minutes``, ``period_start``, ``period_end`` and ``file_date``.
    """
    time_cols = ("period_start", "period_end")
    parsed_df = scan_with_path_fields(
        df, COUNTER_FILE_NAME_PATTERN, FILE_NAME_FIELD_POSITIONS
    ).withColumns(
        {name: parse_timestamp(name, COMPACT_MINUTE_FORMAT) for name in time_cols}
    )
    return drop_null_rows(
        with_pushdown_barrier(parsed_df, *time_cols), time_cols
    ).withColumns(
        {
            "minutes": F.col("minutes").try_cast("int"),
            "file_date": as_date("period_start"),
        }
    )


def read_counter_files(deliveries: DataFrame) -> DataFrame:
    """Decompress counter files into chunks, flagging corrupt files and missing required columns."""
    chunks = packed_csv.read_packed_csv(spread(deliveries), "gzip")
    has_counter = F.exists("header", lambda col_name: col_name.rlike(r"\d"))
    return packed_csv.with_skip_reason(
        packed_csv.flag_missing_headers(chunks, RECORD_HEADER_MAP),
        F.when(~has_counter, "has no counter column"),
    )


def parse_counter_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record: ``result_time``, ``object_name`` and ``readings`` in header order.

    Any column name that contains a digit is treated as a counter id.
    """
    counter_indices = F.transform(
        "header", lambda col_name, i: F.when(col_name.rlike(r"\d"), i)
    )
    readings = F.transform(
        "_counters",
        lambda i: F.struct(
            F.get("header", i).alias("counter_id"), F.get("record", i).alias("reading")
        ),
    )
    indexed_df = chunks.withColumn("_counters", F.array_compact(counter_indices))
    return packed_csv.select_by_header(
        indexed_df, RECORD_HEADER_MAP, readings=readings
    ).drop("_counters")
