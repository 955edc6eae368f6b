"""Test the column functions against hand-computed expected values."""

import math
from datetime import UTC, date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.building import at, make_df
from tests.comparing import assert_same_rows
from towerline.days import Days, Hours
from towerline.functions import kpi, naming, numbers, text, times
from towerline.plans.counters import resolve_cells
from towerline.schemas import KNOWN_COUNTERS


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each input to its expected value."""

    def assert_cases(function, cases, dtype="string"):
        input_df = make_df(spark, f"value {dtype}", [(value,) for value in cases])
        actual = (
            input_df.select(function(F.col("value"))).toArrow().column(0).to_pylist()
        )
        assert dict(zip(cases, actual, strict=True)) == cases

    return assert_cases


def test_parse_number_accepts_only_finite_decimals(check):
    valid = {"12": 12.0, " -1.5e2 ": -150.0, ".5": 0.5, "+5.": 5.0}
    invalid = dict.fromkeys(
        ["NIL", "", "1f", "0x10", "NaN", "Infinity", "1e999", "1\n", "٣", None]
    )
    check(numbers.parse_number, valid | invalid)


def test_truncates_toward_zero_and_returns_null_on_overflow(check):
    cases = {127.9: 127, -128.9: -128, 128.0: None, -0.9: 0}
    check(lambda value: numbers.truncate_to(value, "tinyint"), cases, "double")
    check(lambda value: numbers.truncate_to(value, "long"), {2.0**63: None}, "double")


def test_safe_ratio_requires_positive_denominator(check):
    cases = {4.0: 2.5, 0.0: None, -1.0: None, None: None}
    check(lambda value: numbers.safe_ratio(F.lit(10), value), cases, "double")


def test_row_reduce_skips_nulls(spark):
    df = make_df(spark, "a double, b double", [(1.0, None), (None, None), (2.0, 3.0)])
    reduced = df.select(*(numbers.row_reduce("ab", how) for how in ("sum", "max")))
    assert_same_rows(reduced, [(1.0, 1.0), (0.0, None), (5.0, 3.0)])


def test_round_for_ranking_ignores_summation_order(spark):
    left_sum = (0.1 + 0.2) + 0.3
    right_sum = 0.1 + (0.2 + 0.3)
    larger = 0.6 + 1e-9
    totals = [
        numbers.round_for_ranking(F.lit(total))
        for total in (left_sum, right_sum, larger, math.inf)
    ]
    actual = spark.range(1).select(*totals).first()
    assert left_sum != right_sum and actual[0] == actual[1] < actual[2] < actual[3]


def test_parse_timestamp_requires_exact_format(check):
    invalid = [
        "2025-02-30 10:00",
        "2025-04-05 24:00",
        "2025-4-05 10:00",
        "2025-04-05 10:00:00",
        None,
    ]
    cases = {"2024-02-29 23:59": at("2024-02-29 23:59")} | dict.fromkeys(invalid)
    check(lambda value: times.parse_timestamp(value, times.MINUTE_FORMAT), cases)
    compact_cases = {"202504052315": at("2025-04-05 23:15"), "202504052360": None}
    check(
        lambda value: times.parse_timestamp(value, times.COMPACT_MINUTE_FORMAT),
        compact_cases,
    )


def test_strict_parsing_raises_on_invalid_input(check):
    with pytest.raises(SparkRuntimeException, match="20250230"):
        check(
            lambda v: times.parse_timestamp(v, times.COMPACT_DAY_FORMAT, strict=True),
            {"20250230": 0},
        )


def test_localize_uses_dst_for_ambiguous_times_and_shifts_nonexistent_times_forward(
    check,
):
    cases = {
        at("2024-04-06 23:30"): at("2024-04-07 02:30").replace(tzinfo=UTC),
        at("2025-09-07 00:30"): at("2025-09-07 04:30").replace(tzinfo=UTC),
    }
    check(times.localize, cases, "timestamp_ntz")


def test_format_epoch_millis_floors_to_seconds(check):
    cases = {1704067200999: "2024-01-01 00:00:00+0000", -1: "1969-12-31 23:59:59+0000"}
    check(times.format_epoch_millis, cases, "bigint")


def test_period_keys_apply_lag_across_year_boundary(check):
    keys = {
        "day_key": "20241231",
        "hour_key": "2024123118",
        "week_start": date(2024, 12, 30),
    }
    check(
        lambda v: times.period_keys(v, 12),
        {at("2025-01-01 06:59"): keys},
        "timestamp_ntz",
    )


def test_link_key_ignores_case_padding_and_apostrophes(check):
    cases = {"Te 0/1": "corer1te0&1&1", "\xa0'TE0/1\t": "corer1te0&1&1", None: None}
    check(lambda port: text.link_key(F.lit(" Core-R1"), port), cases)


OBJECT_NAMES = {
    "Cell Name=13_101_4G_L700-1, eNodeB ID=130101": (
        "13_101_4g_l700-1",
        130101,
        "13_101",
        "4G",
    ),
    "UCELL:Label=13_101_3G_U850-1, CellID=7": (
        "13_101_3g_u850-1",
        None,
        "13_101",
        "3G",
    ),
    "Cell Name=L1VA2_3_4G_X, eNodeB ID=5": ("l1va2_3_4g_x", 5, "l1va2", "4G"),
    "Cell Name=MOV1_22_4G_B7-2, eNodeB ID=6": ("mov1_22_4g_b7-2", 6, "mov1_22", "4G"),
    "gNodeB Function Name=13_101_5G, NR Cell ID=1": ("13_101_5g", None, "13_101", "5G"),
    "Cell Name=LAB_4G_X, eNodeB ID=8": ("lab_4g_x", 8, None, None),
    "Board 3": (None, None, None, None),
}


def test_object_names_resolve_by_first_matching_rule(spark):
    names = make_df(spark, "object_name string", [(name,) for name in OBJECT_NAMES])
    assert_same_rows(
        resolve_cells(names), [(name, *rest) for name, rest in OBJECT_NAMES.items()]
    )


def test_hourly_rules_skip_5g_stations_and_keep_lowercase(spark):
    names = make_df(spark, "object_name string", [(name,) for name in OBJECT_NAMES])
    techs = resolve_cells(names, hourly_rules=True).select("tech")
    assert [row.tech for row in techs.collect()] == [
        "4g",
        "3g",
        "4G",
        "4g",
        None,
        None,
        None,
    ]


def test_extract_site_code(check):
    cases = {"13S_101-1": "13S_101", "13_101-2100": "13_100", "RM12_345-1": "RM12_345"}
    check(
        lambda name: naming.extract_site_code(name, False),
        cases | {"ABC123": "AB_123", "lab": None},
    )
    check(lambda name: naming.extract_site_code(name, True), {"13S_101-1": "13s_101"})


def test_parse_dn_keeps_last_value_for_duplicate_keys(check):
    cases = {
        "NET-1/MRBTS-7/LNCEL-2-x": [("MRBTS", "7"), ("LNCEL", "2")],
        "NET-1/A-1/A-2/B-3/B": [("A", "2")],
        "MRBTS-7": [],
    }
    check(naming.parse_dn, cases)


def test_classify_tech_uses_highest_priority_dn_key(check):
    cases = {
        "N/MRBTS-1/NRBTS-1": "5G",
        "N/MRBTS-1": "4G",
        "N/RNC-1/BSC-2": "2G",
        "N/RNC": None,
    }
    check(lambda dn: naming.classify_tech(naming.parse_dn(dn)), cases)


def test_file_feed_kpi_formulas(spark):
    df = make_df(spark, "volume double, users double", [(9e9, 4.0), (1.8e6, None)])
    lte = df.select(*kpi.kpi_lte_bits("volume", "users", 15, fill_users=False).values())
    assert_same_rows(lte, [(9000.0, 10.0, 4.0, 2.5), (1.8, 0.002, None, None)])
    nr = df.filter("users IS NULL").select(*kpi.kpi_nr("volume", "users", 15).values())
    assert_same_rows(nr, [(1800.0, 2.0, 0.0, None)])


def test_database_feed_kpi_formulas(spark):
    umts = dict(zip(KNOWN_COUNTERS, [2e6, 1.5e5, 5e4, 100.0, 200.0, 3.0], strict=False))
    lte = {"ip_tput_vol_dl_qci_9": 7.2e9, "rrc_connected_ue_max": 2.0}
    df = make_df(spark, "db_counters", [umts, lte])
    assert_same_rows(
        df.select(*kpi.kpi_hsdpa().values()), [(3600.0, 1.0, 3.0, 2.0), (None,) * 4]
    )
    expected = [(7200.0, 2.0, 2.0, 1.0), (0.0, 0.0, 0.0, None)]
    assert_same_rows(df.select(*kpi.kpi_lte_qci().values()), expected)


def test_ranges_subtract_lag_from_run_time():
    assert list(Days.behind(at("2025-01-01 11:59"), 12)) == [date(2024, 12, 31)]
    assert Hours.behind(at("2025-01-01 05:20"), 6).first == at("2024-12-31 23:00")


def test_whole_weeks_span_year_boundary():
    week = Days.single(date(2025, 1, 1)).whole_weeks()
    assert (week.mondays(), week.last) == ([date(2024, 12, 30)], date(2025, 1, 5))


def test_day_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="ends before"):
        Days(date(2025, 1, 2), date(2025, 1, 1))
