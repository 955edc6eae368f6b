"""Test daily availability on edge-case polls, and its shuffle size. All polls are synthetic."""

from datetime import date

from pyspark.sql import DataFrame

from tests.building import make_df, count_shuffled_rows
from tests.comparing import sorted_rows
from towerline.plans.link_faults import compute_daily_availability

DAY = date(2025, 4, 6)


def make_polls_df(spark, *polls: tuple) -> DataFrame:
    """Build one day of polls from (interface, time of day, status) tuples."""
    rows = [
        {
            "devif": devif,
            "sample_time": time_of_day and f"{DAY} {time_of_day}",
            "ifoper": status,
        }
        for devif, time_of_day, status in polls
    ]
    return make_df(spark, "link_traffic", rows)


def test_gaps_and_outages_with_duplicate_and_incomplete_polls(spark):
    traffic = make_polls_df(
        spark,
        *[
            (1, "23:59:59", 1),
            (1, "00:00:00", 1),
            (1, "00:04:59", 2),
            (1, "00:04:59", 2),
        ],
        *[(1, "00:15:00", None), (1, "00:20:00", 7), (1, "00:21:00", None)],
        *[
            (2, "12:00:00", None),
            (3, None, 2),
            (3, "25:00:00", 2),
            (None, "12:00:00", 2),
        ],
    )
    actual = compute_daily_availability(traffic)
    assert [dtype for _, dtype in actual.dtypes] == [
        "date",
        "bigint",
        *["int"] * 4,
        "double",
    ]
    assert sorted_rows(actual) == [
        (DAY, 1, 4, 284, 282, 2, 0.5),
        (DAY, 2, 1, 0, 0, 0, 1.0),
    ]
    assert compute_daily_availability(make_polls_df(spark)).isEmpty()


def test_single_shuffle_with_one_row_per_link_day_and_partition(spark):
    polls = [
        (1, f"{minute // 60:02}:{minute % 60:02}:00", minute % 7)
        for minute in range(1440)
    ]
    assert count_shuffled_rows(
        compute_daily_availability(make_polls_df(spark, *polls).coalesce(2))
    ) == [2]
