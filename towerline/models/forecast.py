"""Next-day forecast of each site's hourly volume."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from towerline.functions.numbers import clamp, safe_ratio
from towerline.functions.times import as_date, hours, is_weekend, start_of_day
from towerline.scratch import as_lookup, checkpoint_and_measure, checkpointed

# Clamp the ratio of hourly volume to its median to limit the influence of outages and spikes.
RATIO_RANGE = (0.75, 1.25)


def forecast_day(site_hours: DataFrame, day: date | None) -> DataFrame:
    """Forecast ``day`` from earlier ``site_hours``, for every hour of day observed at each site.

    Volume is modelled as the daily network level times the site's seasonal component for that hour
    and day type. The level follows a linear trend; the seasonal component is a trimean, which is
    robust to outages and spikes. ``baseline_vol`` is the naive forecast: the most recent volume
    for the same hour of day.
    """
    target_date = F.lit(day).cast("date")
    history = site_hours.withColumns(
        {"day": as_date("hour_start"), "hour": F.hour("hour_start")}
    )
    history = history.filter(F.col("day") < target_date)
    growth_factors = as_lookup(_estimate_growth_factors(history, target_date))

    scaled_vol = F.col("vol") * F.col("growth")
    same_day_type_vol = F.when(is_weekend("day") == is_weekend(target_date), scaled_vol)
    predicted = F.greatest(
        F.coalesce(_trimean(same_day_type_vol), _trimean(scaled_vol)), F.lit(0.0)
    )
    return (
        history.join(growth_factors, "day")
        .groupBy(
            "site",
            (start_of_day(target_date) + hours(F.col("hour"))).alias("hour_start"),
        )
        .agg(
            F.max_by("vol", "day").alias("baseline_vol"),
            predicted.alias("predicted_vol"),
        )
    )


def _trimean(value: Column) -> Column:
    quartiles = F.percentile(value, [0.25, 0.5, 0.75])
    return quartiles[0] / 4 + quartiles[1] / 2 + quartiles[2] / 4


def _estimate_growth_factors(history: DataFrame, target_date: Column) -> DataFrame:
    """Estimate the growth factor of the network level from each day to ``target_date``."""
    median_vol = F.median("vol").over(
        Window.partitionBy("site", "hour", is_weekend("day"))
    )
    daily_levels = checkpointed(
        history.withColumn("ratio", safe_ratio("vol", median_vol))
        .groupBy("day")
        .agg(F.coalesce(F.avg(clamp("ratio", *RATIO_RANGE)), F.lit(1.0)).alias("level"))
    )
    trend = F.regr_intercept("level", F.datediff("day", target_date))
    target_level = daily_levels.select(
        clamp(F.coalesce(trend, F.avg("level")), *RATIO_RANGE)
    ).scalar()
    return daily_levels.select("day", (target_level / F.col("level")).alias("growth"))


def backtest(site_hours: DataFrame) -> DataFrame:
    """Forecast the latest day from the earlier days and join the forecast to the actuals."""
    history, metrics = checkpoint_and_measure(
        site_hours, latest=F.max(as_date("hour_start")).cast("string")
    )
    latest_day = metrics["latest"] and date.fromisoformat(metrics["latest"])
    actuals = history.withColumnRenamed("vol", "actual_vol")
    return actuals.join(forecast_day(history, latest_day), ["site", "hour_start"])
