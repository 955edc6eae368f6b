"""Test sketches against exact results, and fitted models against held-out data."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import at, make_df
from tests.comparing import assert_same_rows, sorted_rows, run_sql
from towerline.models.forecast import backtest
from towerline.models.link_anomalies import detect_link_anomalies
from towerline.models.profiles import cluster_cells
from towerline.models.throughput import predict_throughput
from towerline.plans import session_usage
from towerline.plans.cell_traffic import aggregate_site_hours
from towerline.queries import access, links, sessions, sessions_sql
from towerline.queries.access_sql import HOURLY_ROWS
from towerline.sources.tables import read_table


def test_small_subscriber_counts_are_exact(spark, awkward):
    estimates = sessions.approx_distinct_subscribers(spark, awkward)
    assert_same_rows(
        estimates, run_sql(sessions_sql.EXACT_DISTINCT_SUBSCRIBERS, awkward)
    )


def test_large_subscriber_counts_are_within_tolerance_and_ignore_duplicates(spark):
    visits = spark.range(120_000).selectExpr(
        "CAST(id AS STRING) AS imsi",
        "DATE '2025-04-05' + CAST(id % 2 AS INT) AS session_date",
        "array(struct(CAST(id % 3 AS STRING) AS nr_cell_label)) AS nr_cells",
    )
    estimates, replayed_estimates = (
        sorted_rows(
            session_usage.estimate_distinct_subscribers(
                session_usage.subscriber_sketches(df)
            )
        )
        for df in (visits, visits.union(visits).repartition(3))
    )
    exact_counts = {"cell_day": 20_000, "cell": 40_000, "day": 60_000, "all": 120_000}
    assert estimates == replayed_estimates and len(estimates) == 12
    assert all(
        row[-1] == pytest.approx(exact_counts[row[0]], rel=0.04) for row in estimates
    )


def test_link_percentile_rank_error_is_within_half_a_percent(spark, awkward):
    sql = """
    SELECT devif, direccion, list(rate / 1e6 ORDER BY rate) FROM (
        SELECT devif, unnest(['IN', 'OUT']) AS direccion, unnest([input_bps, output_bps]) AS rate
        FROM link_traffic
    ) WHERE devif IS NOT NULL AND isfinite(rate) AND rate >= 0 GROUP BY ALL
    """
    actual = sorted_rows(links.approx_link_percentiles(spark, awkward))
    for (*key, values), row in zip(
        sorted_rows(run_sql(sql, awkward)), actual, strict=True
    ):
        count = len(values)
        assert list(row[:3]) == [*key, count]
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:], strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count + 1))
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_forecast_beats_naive_baseline_without_data_leakage(spark, awkward):
    sql = f"""
    WITH sums AS (
        SELECT site, hour_start, file_date, sum(coalesce(vol, 0)) AS vol
        FROM ({HOURLY_ROWS}) GROUP BY ALL
    )
    SELECT site, hour_start, vol AS actual_vol,
        lag(vol) OVER (PARTITION BY site, hour(hour_start) ORDER BY file_date) AS baseline_vol
    FROM sums QUALIFY baseline_vol IS NOT NULL AND file_date = max(file_date) OVER ()
    """
    forecast = access.site_traffic_forecast(spark, awkward).toArrow()
    assert_same_rows(forecast.drop_columns("predicted_vol"), run_sql(sql, awkward))
    pdf = forecast.to_pandas()
    model_error, baseline_error = (
        pdf[["predicted_vol", "baseline_vol"]].sub(pdf.actual_vol, axis=0).abs().sum()
    )
    assert (
        model_error < 0.9 * baseline_error and pdf.predicted_vol.between(0, 1e12).all()
    )

    perturbed_df = read_table(spark, awkward, "cell_kpi_history").withColumn(
        "vol",
        F.when(F.col("file_date") == pdf.hour_start[0].date(), 1.0).otherwise(
            F.col("vol")
        ),
    )
    perturbed_forecast = backtest(aggregate_site_hours(perturbed_df)).drop("actual_vol")
    assert_same_rows(perturbed_forecast, forecast.drop_columns("actual_vol"))


def test_cluster_inertia_does_not_exceed_peak_hour_baseline(spark, awkward):
    sql = f"SELECT feed, cell, hour(hour_start) AS clock, vol FROM ({HOURLY_ROWS}) WHERE vol > 0"
    volumes = (
        run_sql(sql, awkward)
        .to_pandas()
        .pivot_table("vol", ["feed", "cell"], "clock", "sum")
    )
    actual = access.cell_profile_clusters(spark, awkward).toPandas()
    actual = actual.sort_values(["peak_hour", "feed", "cell"]).set_index(
        ["feed", "cell"]
    )
    assert actual.peak_hour.to_dict() == volumes.idxmax(axis=1).to_dict()
    profiles = (
        volumes.div(volumes.sum(axis=1), axis=0).fillna(0).loc[actual.index].to_numpy()
    )

    clusters = [profiles[actual.cluster_id == cluster_id] for cluster_id in range(4)]
    distances = [
        ((profiles - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters
    ]
    assert (np.argmin(distances, axis=0) == actual.cluster_id).all()
    model_inertia, baseline_inertia = (
        sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)
        for groups in (clusters, np.array_split(profiles, 4))
    )
    assert model_inertia <= baseline_inertia


@pytest.mark.parametrize("shapes", [1, 3, 4])
def test_assigns_one_cluster_per_distinct_profile(spark, shapes):
    start = at("2025-03-10")
    base_row = {"feed": "db_60", "file_date": start.date(), "site": "s"}
    peak_hours = [0] * 30 + list(range(shapes))
    rows = [
        base_row
        | {
            "cell": f"c{n}",
            "period_start_time": start + timedelta(hours=hour),
            "vol": n + 1.0,
        }
        for n, hour in enumerate(peak_hours)
    ]
    actual = cluster_cells(make_df(spark, "cell_kpi_history", rows)).select(
        "peak_hour", "cluster_id"
    )
    assert sorted(cluster for _, cluster in set(sorted_rows(actual))) == list(
        range(shapes)
    )


def test_throughput_model_beats_linear_baseline_without_data_leakage(spark, awkward):
    predictions = sessions.session_throughput_model(spark, awkward).toArrow()
    sql = f"""
    SELECT imsi, segment_start_time, segment_start_time % 5 = 0,
        nr_cells[1].median_average_rsrp AS rsrp, nr_erab[1].nr_average_downlink_throughput AS kbps
    FROM ({sessions_sql.DEDUPLICATED_SEGMENTS}) WHERE isfinite(rsrp) AND isfinite(kbps) AND kbps > 0
    """
    assert_same_rows(predictions.drop_columns("predicted_kbps"), run_sql(sql, awkward))
    pdf = predictions.to_pandas()
    train = pdf[~pdf.held_out]
    test = pdf[pdf.held_out]
    baseline = np.polyval(
        np.polyfit(train.rsrp, np.log(train.actual_kbps), 1), test.rsrp
    )
    errors = (
        predicted - np.log(test.actual_kbps)
        for predicted in (np.log(test.predicted_kbps), baseline)
    )
    model_error, baseline_error = map(np.linalg.norm, errors)
    assert model_error < 0.9 * baseline_error

    tripled = F.transform(
        "nr_erab",
        lambda bearer: bearer.withField(
            "nr_average_downlink_throughput",
            bearer["nr_average_downlink_throughput"] * 3,
        ),
    )
    perturbed_df = read_table(spark, awkward, "session_records").withColumn(
        "nr_erab",
        F.when(F.col("segment_start_time") % 5 == 0, tripled).otherwise(
            F.col("nr_erab")
        ),
    )
    perturbed_predictions = predict_throughput(perturbed_df).drop("actual_kbps")
    assert_same_rows(perturbed_predictions, predictions.drop_columns("actual_kbps"))


def test_classifies_injected_link_anomalies(spark):
    # (link, five-minute slots of the third day, rate in Mbit/s, expected verdict)
    events = [
        (1, [3], 900, "polling_fault"),
        (2, [6, 7], 5000, "polling_fault"),
        (3, [10, 11, 12], 400, "surge"),
        (1, [15, 16], 0, "reroute"),
        (2, [15, 16], 200, "reroute"),
        (4, [20, 21], 0, "drop"),
        (1, [22], 300, "surge"),
        (2, [22, 23], 300, "surge"),
    ]
    start = at("2025-04-02 10:00")
    anomalies = {
        (link, start + timedelta(minutes=5 * slot)): (mbps, verdict)
        for link, slots, mbps, verdict in events
        for slot in slots
    }
    rng = random.Random(5)
    times = [
        start + timedelta(days=d, minutes=5 * n)
        for d in range(-2, 3)
        for n in range(24)
    ]
    polls = [
        {
            "devif": link,
            "sample_time": str(time),
            "input_bps": anomalies.get((link, time), [rng.gauss(100, 3)])[0] * 1e6,
            "ifspeed": 1_000_000,
        }
        for link in range(1, 5)
        for time in times
    ]
    endpoints = [(1, "a", "b"), (2, "a", "c"), (3, "d", "unknow"), (4, "e", "unknow")]
    catalog = make_df(
        spark, "devif bigint, extremo_a string, extremo_b string", endpoints
    )
    actual = detect_link_anomalies(make_df(spark, "link_traffic", polls), catalog)
    expected = [(*key, verdict) for key, (_, verdict) in anomalies.items()]
    assert_same_rows(actual.select("devif", "slot", "verdict"), expected)
