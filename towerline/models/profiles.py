"""Clustering of cells by their daily traffic profile."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerline.functions.numbers import round_for_ranking, or_zero
from towerline.plans.cell_traffic import select_hourly_rows
from towerline.scratch import checkpoint_and_measure, checkpointed, run_concurrently

CLUSTERS = 4
RESTARTS = 4
FIRST_ITERATIONS = 200


def build_daily_profiles(history: DataFrame) -> DataFrame:
    """Return each cell's ``peak_hour`` and ``profile``, its volume share for each hour of day."""
    hourly_volumes = (
        select_hourly_rows(history)
        .filter(F.col("vol") > 0)
        .groupBy("feed", "cell", F.hour("hour_start").alias("hour"))
        .agg(F.sum("vol").alias("vol"))
    )
    cells = hourly_volumes.groupBy("feed", "cell").agg(
        F.min(F.struct((-round_for_ranking("vol")).alias("depth"), "hour"))[
            "hour"
        ].alias("peak_hour"),
        F.map_from_entries(F.collect_list(F.struct("hour", "vol"))).alias("volumes"),
        F.sum("vol").alias("total"),
    )
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: or_zero(F.col("volumes")[hour] / F.col("total")),
    )
    return cells.select("feed", "cell", "peak_hour", shares.alias("profile"))


def cluster_cells(history: DataFrame, num_clusters: int = CLUSTERS) -> DataFrame:
    """Assign each cell a ``cluster_id`` by k-means on the profiles, using the best of several runs.

    Identical profiles are fitted as one weighted point, so duplicates can't cause empty clusters.
    """
    profiles = checkpointed(build_daily_profiles(history))
    points, metrics = checkpoint_and_measure(
        profiles.groupBy("profile").count(), distinct=F.count("*")
    )
    if metrics["distinct"] < 2:
        return profiles.withColumn("cluster_id", F.lit(0)).drop("profile")
    make_estimator = partial(
        KMeans,
        featuresCol="profile",
        weightCol="count",
        predictionCol="cluster_id",
        k=min(num_clusters, metrics["distinct"]),
        initMode="random",
        tol=1e-6,
    )
    fit_tasks = [
        partial(_fit_until_converged, make_estimator(seed=seed), points)
        for seed in range(RESTARTS)
    ]
    best_model = min(
        run_concurrently(history.sparkSession, *fit_tasks), key=_model_selection_key
    )
    return best_model.transform(profiles).drop("profile")


def _fit_until_converged(estimator: KMeans, points: DataFrame) -> KMeansModel:
    """Fit k-means, retrying with a higher ``maxIter`` if it hits the limit and may be unconverged."""
    max_iter = FIRST_ITERATIONS
    while (
        model := estimator.setMaxIter(max_iter).fit(points)
    ).summary.numIter >= max_iter:
        max_iter *= 4
    return model


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    return model.summary.clusterSizes.count(0), model.summary.trainingCost
