"""Detection of anomalous link rates and classification of their likely cause.

The fixed outlier threshold used by the reports discards high readings regardless of cause. This
model estimates a per-link baseline and a network-wide load factor, then validates each deviation
against the link's adjacent time slots and the other links on the same devices.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from towerline.functions.numbers import KILO, clamp, or_zero, scale_rate
from towerline.functions.times import is_weekend, minutes
from towerline.operators.combine import restrict_to_keys
from towerline.operators.quantiles import sorted_quantile
from towerline.operators.timeseries import resample_max
from towerline.plans.catalog import UNKNOWN_LABEL
from towerline.plans.link_series import (
    ACTIVE_THRESHOLD_MBPS,
    RATE_COLUMNS,
    SLOT_MINUTES,
    unpivot_directions,
    select_timestamped_samples,
)
from towerline.scratch import as_lookup, checkpointed, staged

MIN_BASELINE_SAMPLES = 7
ANOMALY_Z_THRESHOLD = 5
# Lower bounds on a link's spread, applied even if the link is constant or idle.
MIN_RELATIVE_SPREAD = 0.05
MIN_SPREAD_MBPS = 1.0
# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
# To limit one link's influence on the load factor, clamp its ratio to this range and smooth the
# mean with this many pseudo-observations of normal load.
LOAD_RANGE = (0.5, 1.5)
PRIOR_LINKS = 10
# Neighbouring links must change by at least this fraction of a link's change to explain it.
EXPLAINED_SHARE = 0.5

_READING_KEYS = ["devif", "direccion", "slot"]


def detect_link_anomalies(traffic: DataFrame, links: DataFrame) -> DataFrame:
    """Return the anomalous five-minute rates of catalogued links, each with a ``verdict``:

    - ``polling_fault``: a negative or over-capacity rate, or an isolated, uncorroborated slot;
    - ``reroute``: ``sustained``, and links on a shared device moved the opposite way
      (``against_mbps``);
    - ``surge`` or ``drop``: sustained, or links on a shared device moved the same way
      (``along_mbps``).
    """
    deviations = checkpointed(_find_deviations(staged(_with_baseline(traffic, links))))
    min_change = EXPLAINED_SHARE * F.abs("change_mbps")
    is_plausible = ~F.col("impossible") & (
        F.col("sustained") | (F.col("along_mbps") >= min_change)
    )
    verdict = (
        F.when(~is_plausible, "polling_fault")
        .when(F.col("sustained") & (F.col("against_mbps") >= min_change), "reroute")
        .when(F.col("change_mbps") > 0, "surge")
        .otherwise("drop")
    )
    evidence_cols = ["sustained", "along_mbps", "against_mbps"]
    return (
        deviations.join(
            _compute_neighbour_changes(deviations, links), _READING_KEYS, "left"
        )
        .fillna(0.0, evidence_cols)
        .select(
            *_READING_KEYS,
            "mbps",
            "expected_mbps",
            "score",
            *evidence_cols,
            verdict.alias("verdict")
        )
    )


def _with_baseline(traffic: DataFrame, links: DataFrame) -> DataFrame:
    """Add to each slot the median and spread for its link, direction, hour of day and day type.

    Each group has twelve slots per day, so the collected list is bounded by the date range.
    Invalid rates are excluded from both statistics. A group with too few valid samples falls back
    to the medians across its link's groups, with a spread that also covers between-group variation.
    """
    samples = select_timestamped_samples(traffic)
    peaks = resample_max(
        samples, ["devif"], "slot", SLOT_MINUTES, [*RATE_COLUMNS, "ifspeed"]
    )
    rates = unpivot_directions(
        restrict_to_keys(peaks, links, ["devif"]), "devif", "slot", "ifspeed"
    )
    port_mbps = F.when(F.col("ifspeed") > 0, scale_rate("ifspeed", KILO))
    is_invalid = ((F.col("mbps") < 0) | (F.col("mbps") > port_mbps)).eqNullSafe(True)
    reading = F.struct("slot", "mbps", is_invalid.alias("impossible"))
    q1, median, q3 = (sorted_quantile(F.col("ascending"), q) for q in (0.25, 0.5, 0.75))
    min_spread = F.greatest(MIN_RELATIVE_SPREAD * median, F.lit(MIN_SPREAD_MBPS))
    valid_rates = F.filter("peers", lambda sample: ~sample["impossible"])["mbps"]
    link_window = Window.partitionBy("devif", "direccion")
    quartiles = F.percentile("usual", [0.25, 0.5, 0.75]).over(link_window)
    link_spread = F.greatest(
        F.median("spread").over(link_window), (quartiles[2] - quartiles[0]) / NORMAL_IQR
    )
    is_sparse = F.size("ascending") < MIN_BASELINE_SAMPLES
    fallbacks = {"usual": quartiles[1], "spread": link_spread}
    return (
        rates.repartition("devif", "direccion")
        .groupBy("devif", "direccion", F.hour("slot"), is_weekend("slot"))
        .agg(F.collect_list(reading).alias("peers"))
        .withColumn("ascending", F.sort_array(valid_rates))
        .withColumns(
            {"usual": median, "spread": F.greatest((q3 - q1) / NORMAL_IQR, min_spread)}
        )
        .withColumns(
            {
                n: F.when(is_sparse, fallback).otherwise(F.col(n))
                for n, fallback in fallbacks.items()
            }
        )
        .select("devif", "direccion", "usual", "spread", F.inline("peers"))
    )


def _find_deviations(readings: DataFrame) -> DataFrame:
    """Return slots that are invalid or far from the link's median scaled by network-wide load."""
    ratio = clamp(F.col("mbps") / F.col("usual"), *LOAD_RANGE)
    network_load = as_lookup(
        readings.filter((F.col("usual") > ACTIVE_THRESHOLD_MBPS) & ~F.col("impossible"))
        .groupBy("direccion", "slot")
        .agg(
            ((F.sum(ratio) + PRIOR_LINKS) / (F.count("*") + PRIOR_LINKS)).alias("load")
        )
    )
    flagged = (
        readings.join(network_load, ["direccion", "slot"], "left")
        .withColumn("expected_mbps", F.col("usual") * F.coalesce("load", F.lit(1.0)))
        .withColumn("change_mbps", F.col("mbps") - F.col("expected_mbps"))
        .withColumn("score", F.col("change_mbps") / F.col("spread"))
        .filter(F.col("impossible") | (F.abs("score") > ANOMALY_Z_THRESHOLD))
    )
    window = Window.partitionBy("devif", "direccion", "impossible", F.signum("score"))
    prev_slot, next_slot = (
        F.lag("slot", offset).over(window.orderBy("slot")) for offset in (1, -1)
    )
    min_gap = F.least(F.col("slot") - prev_slot, next_slot - F.col("slot"))
    return flagged.withColumn("sustained", min_gap.eqNullSafe(minutes(SLOT_MINUTES)))


def _compute_neighbour_changes(deviations: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the sustained same-sign and opposite-sign changes of links that share a device.

    Changes are summed per device and the link's own change is subtracted, avoiding a self-join.
    """
    endpoints = links.select(
        "devif", F.explode(F.array("extremo_a", "extremo_b")).alias("device")
    )
    sustained_change = or_zero(
        F.when(F.col("sustained") & ~F.col("impossible"), F.col("change_mbps"))
    )
    by_device = deviations.join(
        endpoints.filter(F.col("device") != UNKNOWN_LABEL).distinct(), "devif"
    )
    by_device = by_device.withColumns(
        {
            "rise": F.greatest(sustained_change, F.lit(0.0)),
            "fall": F.greatest(-sustained_change, F.lit(0.0)),
        }
    )
    join_keys = ["device", "direccion", "slot"]
    totals = by_device.groupBy(*join_keys).agg(
        F.sum("rise").alias("up"), F.sum("fall").alias("down")
    )
    neighbour_rise = F.col("up") - F.col("rise")
    neighbour_fall = F.col("down") - F.col("fall")
    is_rising = F.col("change_mbps") > 0
    return (
        by_device.join(as_lookup(totals), join_keys)
        .groupBy(*_READING_KEYS)
        .agg(
            F.max(F.when(is_rising, neighbour_rise).otherwise(neighbour_fall)).alias(
                "along_mbps"
            ),
            F.max(F.when(is_rising, neighbour_fall).otherwise(neighbour_rise)).alias(
                "against_mbps"
            ),
        )
    )
