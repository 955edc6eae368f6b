"""Prediction of 5G downlink throughput for session segments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerline.functions.numbers import clamp, finite_or_null, or_zero
from towerline.functions.times import from_epoch_millis
from towerline.plans.session_usage import (
    first_bearer_field,
    first_cell_field,
    map_tile_struct,
)
from towerline.plans.sessions import SEGMENT_KEY, deduplicate_segments
from towerline.scratch import as_lookup, checkpoint_and_measure

# One in this many segments is held out for evaluation, selected by start time.
HOLDOUT_EVERY = 5
SIGNAL_BAND_DB = 5
FACTORS = ("signal_band", "hour", "cell", "tile")


def build_labelled_segments(records: DataFrame) -> DataFrame:
    """Return the segments with a valid RSRP and positive throughput, along with their features."""
    rsrp = finite_or_null(first_cell_field("median_average_rsrp"))
    segments = deduplicate_segments(records).select(
        *SEGMENT_KEY,
        (F.col("segment_start_time") % HOLDOUT_EVERY == 0).alias("held_out"),
        rsrp.alias("rsrp"),
        finite_or_null(first_bearer_field("nr_average_downlink_throughput")).alias(
            "actual_kbps"
        ),
        F.rint(rsrp / SIGNAL_BAND_DB).alias("signal_band"),
        F.hour(from_epoch_millis("segment_start_time")).alias("hour"),
        first_cell_field("nr_cell_label").alias("cell"),
        map_tile_struct().alias("tile"),
    )
    return segments.filter(F.col("rsrp").isNotNull() & (F.col("actual_kbps") > 0))


def predict_throughput(records: DataFrame) -> DataFrame:
    """Return ``predicted_kbps`` for each segment, from a model fitted on the training split.

    Log throughput is modelled as linear in signal strength, plus an additive effect for each of
    the ``FACTORS``. The effects are fitted sequentially on the residuals.
    """
    train_label = F.when(~F.col("held_out"), F.log("actual_kbps"))
    segments, stats = checkpoint_and_measure(
        build_labelled_segments(records).withColumn("known", train_label),
        slope=or_zero(finite_or_null(F.regr_slope("known", "rsrp"))),
        mean_rsrp=or_zero(finite_or_null(F.regr_avgx("known", "rsrp"))),
        mean=or_zero(F.avg("known")),
        low=or_zero(F.min("known")),
        high=or_zero(F.max("known")),
    )
    linear_estimate = stats["mean"] + stats["slope"] * (
        F.col("rsrp") - stats["mean_rsrp"]
    )
    segments = segments.withColumn(
        "estimate", clamp(linear_estimate, stats["low"], stats["high"])
    )
    for factor in FACTORS:
        segments = (
            segments.join(_estimate_factor_effects(segments, factor), factor, "left")
            .withColumn("estimate", F.col("estimate") + or_zero("effect"))
            .drop("effect")
        )
    predicted = F.exp(clamp("estimate", stats["low"], stats["high"])).alias(
        "predicted_kbps"
    )
    return segments.select(*SEGMENT_KEY, "held_out", "rsrp", "actual_kbps", predicted)


def _estimate_factor_effects(segments: DataFrame, factor: str) -> DataFrame:
    """Return the mean residual per factor level, with empirical Bayes shrinkage toward 0.

    All effects are 0 if the levels differ no more than sampling noise would explain.
    """
    residual = F.col("known") - F.col("estimate")
    size, mean = F.col("size"), F.col("mean")
    group_stats, totals = checkpoint_and_measure(
        segments.filter(F.col("known").isNotNull() & F.col(factor).isNotNull())
        .groupBy(factor)
        .agg(
            F.count("*").alias("size"),
            F.avg(residual).alias("mean"),
            F.var_pop(residual).alias("variance"),
        ),
        groups=F.count("*"),
        rows=or_zero(F.sum(size)),
        within=or_zero(F.sum(size * F.col("variance"))),
        between=or_zero(F.sum(size * mean * mean)),
    )
    shrinkage_weight = F.lit(0.0)
    if totals["rows"] > totals["groups"]:
        within_var = totals["within"] / (totals["rows"] - totals["groups"])
        between_var = (totals["between"] - totals["groups"] * within_var) / totals[
            "rows"
        ]
        if between_var > 0:
            shrinkage_weight = size * between_var / (size * between_var + within_var)
    return as_lookup(
        group_stats.select(factor, (shrinkage_weight * mean).alias("effect"))
    )
