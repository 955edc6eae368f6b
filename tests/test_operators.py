"""Test the generic operators against hand-computed results and brute-force implementations."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.building import at, make_df
from tests.comparing import assert_same_rows
from towerline.functions.times import hours
from towerline.operators import (
    cleaning,
    combine,
    outliers,
    sequences,
    snapshots,
    timeseries,
)
from towerline.operators.groups import GroupedRows, Quantiles, make_skew_joiner
from towerline.operators.ledger import replay_ledger


def make_single_group(spark, *values):
    return GroupedRows.split(
        make_df(spark, "key int, v double", [(1, v) for v in values]), ["key"]
    )


def values_of(groups):
    return sorted(row.v for row in groups.rows().collect())


def test_nulls_are_imputed_with_group_mean(spark):
    imputed = outliers.impute_group_mean(
        make_single_group(spark, 10.0, None, 30.0), ["v"]
    )
    assert values_of(imputed) == [10, 20, 30]


@pytest.mark.parametrize(("units", "replacement"), [(None, 26.75), (1, 26)])
def test_outlier_is_replaced_with_mean_including_outlier(spark, units, replacement):
    group = make_single_group(spark, 1.0, 2.0, 4.0, 100.0)
    cleaned = outliers.replace_iqr_outliers(group, ["v"], whole_units=units)
    assert values_of(cleaned) == [1, 2, 4, replacement]


def test_hot_key_quantiles_are_exact_for_any_distribution(spark, hot_above):
    rng = random.Random(1)
    distributions = {
        "spread": [rng.uniform(-5, 5) for _ in range(5000)],
        "tight with a far outlier": [1 + n * 1e-13 for n in range(500)] + [1e300],
        "exponential": [1.5**n for n in range(120)],
        "ties": [float(rng.randrange(3)) for _ in range(300)],
        None: [7.0] * 200,
        "small": [1.0, 2.0],
    }
    rows = [
        (key, value)
        for key, values in distributions.items()
        for value in [*values, None]
    ]
    rows += [("empty", None)] * 200
    probabilities = (0.0, 0.25, 0.9, 1.0)
    hot_above(100)
    groups = GroupedRows.split(make_df(spark, "key string, v double", rows), ["key"])
    assert groups.ordinary.count() == 3
    expected = [
        (key, len(v), np.quantile(v, probabilities).tolist())
        for key, v in distributions.items()
    ]
    summary = groups.summarise(n=F.count("v"), q=Quantiles("v", probabilities))
    assert_same_rows(summary, [*expected, ("empty", 0, None)])


def test_skew_join_salts_hot_key_without_changing_result(
    spark, hot_above, no_broadcasts
):
    facts = [(0 if n % 3 else n, n) for n in range(90)]
    hot_above(10)
    skew_join = make_skew_joiner(make_df(spark, "key int, n int", facts), "key")
    joined = skew_join(
        make_df(spark, "key int, name string", [(0, "hot"), (3, "cold"), (4, "unused")])
    )
    assert "_salt" in joined._jdf.queryExecution().toString()
    names = {0: "hot", 3: "cold"}
    assert_same_rows(joined, [(key, n, names[key]) for key, n in facts if key in names])


@pytest.fixture(scope="module")
def intervals():
    rng = random.Random(2)
    starts = [
        (key, start) for key in "ab" for start in rng.sample(range(-200, 900), 70)
    ]
    return sorted((key, s, s + rng.choice([1, 2, 5, 9, 120])) for key, s in starts)


def test_previous_value_is_found_across_blocks(spark, intervals):
    df = make_df(spark, "key string, start int, end int", intervals)
    block = F.floor(F.col("start") / 40)
    expected = [
        (*row, previous[2] if previous[0] == row[0] else None)
        for previous, row in zip([(None,), *intervals], intervals, strict=False)
    ]
    assert_same_rows(
        sequences.with_previous_value(df, ["key"], "start", block, F.col("end")),
        expected,
    )


def test_intervals_merge_across_blocks(spark, intervals):
    expected = []
    for key, start, end in intervals:
        if expected and expected[-1][0] == key and start <= expected[-1][2] + 6:
            expected[-1][2:] = max(expected[-1][2], end), expected[-1][3] + 1
        else:
            expected.append([key, start, end, 1])
    df = make_df(spark, "key string, start int, end int", intervals).withColumn(
        "n", F.lit(1)
    )
    block = F.floor(F.col("start") / 40)
    merged = sequences.merge_intervals(df, ["key"], "start", "end", 6, block, n=F.sum)
    assert_same_rows(merged, expected)


def test_peak_concurrency_counts_intervals_from_earlier_blocks(spark, intervals):
    blocks = {}
    for key, start, _ in intervals:
        concurrency = sum(k == key and s <= start < e for k, s, e in intervals)
        blocks.setdefault((key, start - start % 40), []).append((concurrency, -start))
    expected = [
        (*key, len(points), max(points)[0], -max(points)[1])
        for key, points in blocks.items()
    ]
    df = make_df(spark, "key string, start int, end int", intervals)
    assert_same_rows(
        sequences.peak_concurrency(df, ["key"], "start", "end", 40), expected
    )


def test_ledger_entries_expire_exactly_at_ttl_and_duplicates_do_not_extend_it(spark):
    entry_hours = {
        0: 0,
        1: 0,
        9: 0,
        10: 10,
        12: 10,
        13: 10,
        19: 10,
        21: 21,
        30: 21,
        31: 31,
        90: 90,
    }
    timestamps = {
        hour: at("2025-04-05") + timedelta(hours=hour) for hour in entry_hours
    }
    arrivals = make_df(
        spark,
        "name string, time timestamp_ntz",
        [("f", t) for t in timestamps.values()],
    )
    replayed = replay_ledger(arrivals, ["name"], "time", hours(10), per_pass=3)
    assert_same_rows(
        replayed,
        [("f", timestamps[hour], timestamps[e]) for hour, e in entry_hours.items()],
    )


def test_upsampling_forward_fills_within_each_series_and_day(spark):
    day = date(2025, 3, 10)
    rows = [
        (day, "a", at("2025-03-10 00:00"), 8.0),
        (day, "a", at("2025-03-10 01:00"), 4.0),
        (day, "b", at("1990-01-01 00:00"), None),
        (day, "b", at("2025-03-10 00:20"), 1.0),
    ]
    series = make_df(spark, "day date, key string, time timestamp_ntz, v double", rows)
    upsampled = timeseries.upsample_ffill(
        series, ["day", "key"], "time", 15, ["v"], day="day"
    )
    assert [row.v for row in upsampled.orderBy("key", "time").collect()] == [
        8,
        8,
        8,
        8,
        4,
        None,
        1,
    ]


def test_chunking_and_pivoting_round_trip_losslessly(spark):
    times = [
        "1969-12-31 23:59:59",
        "2025-10-05 02:15:00",
        "2025-10-05 02:20:00",
        "2025-10-05",
    ]
    rows = [
        (key, at(time), float(n))
        for n, time in enumerate(times)
        for key in "ab"[: n + 1]
    ]
    series = make_df(spark, "key string, time timestamp_ntz, v double", rows)
    chunks = timeseries.pack_series_chunks(series, ["key"], "time", "v", 5, 12)
    assert chunks.count() == 5
    assert_same_rows(timeseries.unpack_series_chunks(chunks, "time", "v", 5), rows)
    matrix = timeseries.pivot_time(
        series, ["key"], "time", "v", [at(time) for time in times]
    )
    assert_same_rows(timeseries.unpivot_time(matrix, "time", "v"), rows)


def test_most_frequent_date_counts_distinct_times_and_breaks_ties_by_earliest(spark):
    times = ["2025-01-02 00:00"] * 5 + ["2025-01-01 23:55"]
    df = make_df(
        spark, "key int, time timestamp_ntz", [(1, at(time)) for time in times]
    )
    assert_same_rows(
        timeseries.most_frequent_date(df, ["key"], "time", "day"),
        [(1, date(2025, 1, 1))],
    )


def test_diff_of_identical_snapshots_is_empty(spark):
    df = make_df(
        spark, "day int, id int", [(day, n) for day in (1, 5) for n in (1, 2, None)]
    )
    assert snapshots.diff_snapshots(df, "day", [(1, 5)], ["id"]).isEmpty()


def test_all_rows_with_duplicate_key_are_dropped(spark):
    df = make_df(
        spark, "key int, v string", [(1, "a"), (1, "b"), (2, None), (None, "c")]
    )
    assert_same_rows(
        combine.drop_duplicated_keys(df, ["key"]), [(2, None), (None, "c")]
    )


def test_rename_handles_special_characters_in_column_names(spark):
    df = make_df(spark, "v int", [(1,)]).toDF("VS.Rtt `mean` (ms)")
    assert (
        cleaning.select_and_rename(df, {"VS.Rtt `mean` (ms)": "rtt"}).first().rtt == 1
    )


def test_strict_coercion_error_includes_invalid_value(spark):
    df = make_df(spark, "v string", [("1",), (None,), ("10G",)])
    with pytest.raises(SparkRuntimeException, match="v is not a number: 10G"):
        cleaning.coerce_numeric(df, ["v"], strict=True).collect()
