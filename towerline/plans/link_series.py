"""Clean polled interface traffic into one time series per daily file, link and direction.

Rates stay in bit/s until the last step. Polled rates are integers, so their sums and
quartiles are exact, and threshold comparisons do not depend on how the rows are partitioned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerline.functions.numbers import MEGA, row_reduce, scale_rate
from towerline.functions.times import SECOND_FORMAT, parse_timestamp
from towerline.operators.cleaning import (
    coerce_numeric,
    drop_null_rows,
    drop_sentinel,
    filter_equals,
    handle_negatives,
)
from towerline.operators.combine import merge_rows_by_max, unpivot_measures
from towerline.operators.costly import with_pushdown_barrier
from towerline.operators.groups import GroupedRows
from towerline.operators.outliers import (
    flag_iqr_outliers,
    impute_group_mean,
    replace_iqr_outliers,
)
from towerline.operators.timeseries import resample_max
from towerline.plans.catalog import MISSING_LABEL

DIRECTIONS = {"IN": "input_bps", "OUT": "output_bps"}
RATE_COLUMNS = tuple(DIRECTIONS.values())
LINK_DAY_KEYS = ("file_date", "devif")
SERIES_KEYS = (*LINK_DAY_KEYS, "direccion")

SLOT_MINUTES = 5
ACTIVE_THRESHOLD_MBPS = 5
STATUS_UP = 1


def select_timestamped_samples(traffic: DataFrame) -> DataFrame:
    """Return samples with an interface ID and a valid timestamp, parsed into ``slot``."""
    parsed = drop_null_rows(traffic, ["devif"]).withColumn(
        "slot", parse_timestamp("sample_time", SECOND_FORMAT)
    )
    return coerce_numeric(
        drop_null_rows(with_pushdown_barrier(parsed, "slot"), ["slot"]), RATE_COLUMNS
    )


def clean_samples(traffic: DataFrame) -> DataFrame:
    """Return timestamped samples with negative rates set to null."""
    return handle_negatives(select_timestamped_samples(traffic), RATE_COLUMNS, "null")


def select_invalid_time_samples(traffic: DataFrame) -> DataFrame:
    """Return the samples excluded from every series because their timestamp is invalid."""
    invalid_samples = traffic.filter(
        parse_timestamp("sample_time", SECOND_FORMAT).isNull()
    )
    return invalid_samples.select(*LINK_DAY_KEYS, "sample_time", *RATE_COLUMNS)


def unpivot_directions(samples: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to one row per non-null rate, with ``direccion`` and ``mbps`` columns."""
    rates = {
        direction: scale_rate(rate, MEGA) for direction, rate in DIRECTIONS.items()
    }
    return unpivot_measures(samples, id_columns, rates, "direccion", "mbps")


def group_by_link_day(samples: DataFrame, traffic: DataFrame) -> GroupedRows:
    """Group samples by daily file and link, taking group sizes from the raw ``traffic`` keys."""
    projected = samples.select(*LINK_DAY_KEYS, "slot", *RATE_COLUMNS)
    # Put the high-cardinality key first: sorting is fastest when it resolves most comparisons.
    keys = ("devif", "file_date")
    return GroupedRows.split(
        projected, keys, sized_by=drop_null_rows(traffic, ["devif"])
    )


def filter_active_links(
    links: GroupedRows, threshold_mbps: float = ACTIVE_THRESHOLD_MBPS
) -> GroupedRows:
    """Keep links where the mean of each sample's higher rate strictly exceeds the threshold."""
    with_load = links.attach(_load=F.avg(row_reduce(RATE_COLUMNS, "max")))
    is_active = scale_rate("_load", MEGA) > threshold_mbps
    return with_load.apply(lambda df: df.filter(is_active).drop("_load"))


def series_v2(traffic: DataFrame, links: DataFrame) -> DataFrame:
    """Return five-minute peaks of active catalog links, replacing invalid rates and outliers."""
    groups = group_by_link_day(clean_samples(traffic), traffic).restrict(
        links, ["devif"]
    )
    groups = filter_active_links(impute_group_mean(groups, RATE_COLUMNS))
    cleaned = replace_iqr_outliers(groups, RATE_COLUMNS)
    peaks = cleaned.condense(
        lambda df: resample_max(df, LINK_DAY_KEYS, "slot", SLOT_MINUTES, RATE_COLUMNS)
    )
    return unpivot_directions(peaks, *LINK_DAY_KEYS, "slot").select(
        *SERIES_KEYS, "slot", "mbps"
    )


def series_v3(traffic: DataFrame, links: DataFrame) -> DataFrame:
    """Return per-poll rates of enabled, named, active catalog links, replacing outliers."""
    enabled = filter_equals(traffic, ifadmin=STATUS_UP)
    named = drop_sentinel(enabled, ["devname", "ifname", "ifalias"], MISSING_LABEL)
    groups = filter_active_links(
        group_by_link_day(select_timestamped_samples(named), traffic).restrict(
            links, ["devif"]
        )
    )
    cleaned = replace_iqr_outliers(groups, RATE_COLUMNS, whole_units=MEGA)
    peaks = cleaned.condense(lambda df: merge_rows_by_max(df, [*LINK_DAY_KEYS, "slot"]))
    return unpivot_directions(peaks, *LINK_DAY_KEYS, "slot").select(
        *SERIES_KEYS, "slot", "mbps"
    )


def build_activity_audit(traffic: DataFrame, links: DataFrame) -> DataFrame:
    """Report what ``series_v2`` keeps, imputes and replaces for each polled interface and day."""
    null_count = row_reduce(
        (F.col(rate).isNull().cast("int") for rate in RATE_COLUMNS), "sum"
    )
    groups = group_by_link_day(clean_samples(traffic), traffic).apply(
        lambda df: df.withColumn("bad_values", null_count)
    )
    audit = flag_iqr_outliers(
        impute_group_mean(groups, RATE_COLUMNS), RATE_COLUMNS
    ).summarise(
        samples=F.count("*"),
        bad_values=F.sum("bad_values"),
        mean_mbps=scale_rate(F.avg(row_reduce(RATE_COLUMNS, "max")), MEGA),
        outliers_in=F.count_if("input_bps_outlier"),
        outliers_out=F.count_if("output_bps_outlier"),
    )
    catalog_links = links.select("devif", F.lit(True).alias("listed")).distinct()
    return audit.join(catalog_links, "devif", "left").select(
        *LINK_DAY_KEYS,
        "samples",
        "bad_values",
        F.col("listed").isNotNull().alias("catalogued"),
        "mean_mbps",
        (F.col("mean_mbps") > ACTIVE_THRESHOLD_MBPS).eqNullSafe(True).alias("active"),
        "outliers_in",
        "outliers_out",
    )
