"""Anomaly detection for cell traffic against a per-cell baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from towerline.functions.times import is_weekend
from towerline.plans.cell_traffic import cell_hours

MIN_BASELINE_SAMPLES = 7
ANOMALY_Z_THRESHOLD = 6


def cell_volume_anomalies(
    history: DataFrame, threshold: float = ANOMALY_Z_THRESHOLD
) -> DataFrame:
    """Return cell hours far from the median volume for their cell, hour of day and day type.

    ``threshold`` is in units of median absolute deviation, which is robust to the anomalies.
    Each window partition has one row per day, so its size is bounded by the date range.
    """
    window = Window.partitionBy("feed", "cell", "hour", "weekend")
    deviation = F.col("vol") - F.col("usual_vol")
    return (
        cell_hours(history)
        .withColumns(
            {"hour": F.hour("hour_start"), "weekend": is_weekend("hour_start")}
        )
        .withColumns(
            {
                "usual_vol": F.median("vol").over(window),
                "peers": F.count("*").over(window),
            }
        )
        .withColumn("spread", F.median(F.abs(deviation)).over(window))
        .filter((F.col("peers") >= MIN_BASELINE_SAMPLES) & (F.col("spread") > 0))
        .filter(F.abs(deviation) > threshold * F.col("spread"))
        .withColumn("score", deviation / F.col("spread"))
        .select("feed", "cell", "hour_start", "vol", "usual_vol", "spread", "score")
    )
