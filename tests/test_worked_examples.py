"""Test reports and analyses on small synthetic inputs against hand-calculated results."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.building import make_arrow_table, at, make_df
from tests.comparing import assert_same_rows
from towerline.cli import discover_queries
from towerline.jobs.link_analyses import STORED_SERIES_SCHEMA
from towerline.models import profiles
from towerline.plans import link_load
from towerline.plans.catalog import get_latest_catalog
from towerline.sources.tables import table_path

MONDAY = date(2025, 3, 10)
# Length in metres of 0.01 degrees of longitude at the equator.
STEP_M = 1111.9492664455875


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **feeds: list[dict]) -> DataFrame:
        for feed, rows in feeds.items():
            pq.write_table(
                make_arrow_table(feed, rows), table_path(str(tmp_path), feed)
            )
        return discover_queries()[name](spark, str(tmp_path))

    return run_query


def day(offset: int) -> date:
    return MONDAY + timedelta(days=offset)


def make_kpi_row(
    site,
    cell,
    tech,
    time,
    vol,
    thrput=None,
    users=None,
    user_thrput=None,
    on=0,
    feed="file_60",
):
    return (
        feed,
        day(on),
        site,
        cell,
        tech,
        1,
        at(f"{day(on)} {time}"),
        vol,
        thrput,
        users,
        user_thrput,
    )


def make_link_row(
    devif, capacity, company="E", tiers="ABC", near="p r", far="q s"
) -> dict:
    endpoint_fields = dict(zip(("localidad_a", "extremo_a"), near.split(), strict=True))
    endpoint_fields |= dict(
        zip(("localidad_b", "extremo_b"), far.split(), strict=False)
    )
    tier_fields = {f"instancia_{n}": tier for n, tier in enumerate(tiers)}
    row = {"file_name": "network_headers_v1.csv", "devif": devif, "capacidad": capacity}
    return row | {"empresa": company} | tier_fields | endpoint_fields


def slot(index: int, on: int = 0):
    return at(f"{day(on)} 10:00") + timedelta(minutes=5 * index)


def make_planning_input(
    spark, catalog: list[dict], rates: dict[tuple[int, int], list]
) -> tuple:
    """Return a cleaned series built from rates keyed by (link, day), and the cleaned catalog."""
    rows = [
        (day(day_offset), devif, "IN", slot(index, day_offset), float(mbps))
        for (devif, day_offset), series in rates.items()
        for index, mbps in enumerate(series)
        if mbps is not None
    ]
    return make_df(spark, STORED_SERIES_SCHEMA, rows), get_latest_catalog(
        make_df(spark, "link_catalog", catalog)
    )


def make_segment(
    offset, label, rsrp=None, x=None, y=None, imsi="1", start=None, volume=None
) -> dict:
    return {
        "broker_id": "b",
        "msg_offset": offset,
        "received_at": at("2025-04-07"),
        "segment_start_time": offset if start is None else start,
        "segment_end_time": 0,
        "imsi": imsi,
        "lte_start_cell_name": "13_101",
        "longitude": x,
        "latitude": y,
        "nr_cells": [{"nr_cell_label": label, "median_average_rsrp": rsrp}],
        "nr_erab": [{"nr_downlink_volume_bytes": volume}],
    }


def test_access_report_aggregates_all_levels(run):
    history = [
        make_kpi_row("s", "a", "4g", "10:00", 10, 1, 4, 2),
        make_kpi_row("s", "a", "4G", "11:00", 20, 5, 2, None),
        make_kpi_row("s", "b", "4G", "10:00", 30, 3, 6, 4),
        make_kpi_row("s", "c", None, "10:00", None, 2, 1, 9, feed="db_60"),
        make_kpi_row("t", "d", "4G", "11:00", 5, 7, 20, 8, feed="db_60"),
        make_kpi_row(None, "e", "4G", "11:00", 99, 99, 99, 99),
    ]
    hour_10 = "2025-03-10 10:00:00"
    hour_11 = "2025-03-10 11:00:00"
    full_day = "2025-03-10"
    assert_same_rows(
        run("access_report_hourly", cell_kpi_history=history).drop("file_date"),
        [
            (0, "s", "a", "4G", hour_10, 10.0, 1.0, 4.0, 2.0),
            (0, "s", "a", "4G", hour_11, 20.0, 5.0, 2.0, 0.0),
            (0, "s", "b", "4G", hour_10, 30.0, 3.0, 6.0, 4.0),
            (0, "s", "c", None, hour_10, 0.0, 2.0, 1.0, 9.0),
            (0, "t", "d", "4G", hour_11, 5.0, 7.0, 20.0, 8.0),
            (1, "s", None, "4G", hour_10, 40.0, 4.0, 6.0, 3.0),
            (1, "s", None, "4G", hour_11, 20.0, 5.0, 2.0, 0.0),
            (1, "t", None, "4G", hour_11, 5.0, 7.0, 20.0, 8.0),
            (2, "s", None, None, hour_10, 40.0, 6.0, 6.0, 5.0),
            (2, "s", None, None, hour_11, 20.0, 5.0, 2.0, 0.0),
            (2, "t", None, None, hour_11, 5.0, 7.0, 20.0, 8.0),
            (10, "s", "a", "4G", full_day, 30.0, 5.0, 4.0, 1.0),
            (10, "s", "b", "4G", full_day, 30.0, 3.0, 6.0, 4.0),
            (10, "s", "c", None, full_day, 0.0, 2.0, 1.0, 9.0),
            (10, "t", "d", "4G", full_day, 5.0, 7.0, 20.0, 8.0),
            (11, "s", None, None, full_day, 60.0, 6.0, 11.0, 2.5),
            (11, "t", None, None, full_day, 5.0, 7.0, 20.0, 8.0),
            (12, "s", None, "4G", full_day, 60.0, 5.0, 10.0, 1.5),
            (12, "t", None, "4G", full_day, 5.0, 7.0, 20.0, 8.0),
            (13, None, None, "4G", full_day, 65.0, 12.0, 32.0, None),
            (14, None, None, None, full_day, 65.0, 12.0, 33.0, None),
        ],
    )


@pytest.mark.parametrize("name", ["bandwidth_daily_v2", "bandwidth_daily_v3"])
def test_bandwidth_report_aggregates_all_levels(run, name):
    catalog = [
        make_link_row(1, 100.0),
        make_link_row(1, 100.0),
        make_link_row(2, 40.0, company="F"),
        make_link_row(3, None, near="p u", far=""),
        make_link_row(4, 7.0, tiers="ADC", far="q v"),
        make_link_row(5, 1000.0),
    ]
    # The last link averages exactly 5 Mbit/s, so it does not count as active.
    rates = {1: (10, 20), 2: (50, 6), 3: (30, 8), 4: (9, 100), 5: (4, 6)}
    polls = [
        {"devif": devif, "file_date": MONDAY, "ifadmin": 1}
        | {"sample_time": str(slot(index)), "input_bps": mbps * 1e6}
        for devif, series in rates.items()
        for index, mbps in enumerate(series)
    ]
    expected = {
        (0,): [
            ("EABCprqs", 100, 20),
            ("EABCprqs", 100, 20),
            ("FABCprqs", 40, 50),
            ("EABCpuunknowunknow", None, 30),
            ("EADCprqv", 7, 100),
            ("EABCprqs", 1000, None),
        ],
        (1,): [
            ("EABCpr", 200, 40),
            ("FABCpr", 40, 50),
            ("EABCpu", 0, 30),
            ("EADCpr", 7, 100),
        ],
        (2,): [("EABC", 200, 50), ("FABC", 40, 50), ("EADC", 7, 100)],
        (3,): [("EAB", 200, 50), ("FAB", 40, 50), ("EAD", 7, 100)],
        (4, 9): [("ABC", 240, 100), ("ADC", 7, 100)],
        (5,): [("EABCp", 200, 50), ("FABCp", 40, 50), ("EADCp", 7, 100)],
        (6,): [("EA", 207, 148), ("FA", 40, 50)],
        (7,): [("A", 247, 154)],
        (8,): [("AB", 240, 100), ("AD", 7, 100)],
        (101, 103, 106): [("ABCrs", 240, 70), ("ADCrv", 7, 100)],
        (102,): [("ABCrq", 240, 70), ("ADCrq", 7, 100)],
        (104,): [("EABCrq", 200, 40), ("FABCrq", 40, 50), ("EADCrq", 7, 100)],
        (105,): [("EABCq", 200, 40), ("FABCq", 40, 50), ("EADCq", 7, 100)],
        (107,): [("ABCs", 240, 70), ("ADCv", 7, 100)],
        (108,): [("EABCs", 200, 40), ("FABCs", 40, 50), ("EADCv", 7, 100)],
    }
    report = run(name, link_traffic=polls, link_catalog=catalog).filter(
        F.col("fecha") == MONDAY
    )
    labels = F.concat_ws("", *report.drop("descripcion").columns[2:11])
    assert_same_rows(
        report.select(
            "total",
            labels,
            *(F.round(column).cast("int") for column in ("capacidad", "bw_mbps")),
        ),
        [
            (code, *row)
            for codes, rows in expected.items()
            for code in codes
            for row in rows
        ],
    )


def test_busy_hour_breaks_ties_by_earliest_hour(run):
    history = [
        make_kpi_row("s", "a", "4G", "09:00", 4, users=1),
        make_kpi_row("s", "a", "4G", "09:30", 1, users=2),
        make_kpi_row("s", "b", "4G", "09:00", 3),
        make_kpi_row("s", "a", "4G", "15:00", 8, users=50),
        make_kpi_row("s", "a", "4G", "16:00", 4),
        make_kpi_row("t", "c", "4G", "12:00", None),
    ]
    assert_same_rows(
        run("site_busy_hour", cell_kpi_history=history),
        [
            (MONDAY, "s", at("2025-03-10 09:00"), 8.0, 3.0, 2, 20.0, 0.4),
            (MONDAY, "t", at("2025-03-10 12:00"), 0.0, 0.0, 1, 0.0, None),
        ],
    )


def test_top_cell_volume_share_is_relative_to_all_cells(run):
    history = [make_kpi_row("s", f"c{n:02}", "4G", "10:00", 2) for n in range(22)]
    history += [make_kpi_row("s", "z", "4g", "10:00", 3, users=7)] * 2 + [
        make_kpi_row("s", "y", None, "10:00", 99)
    ]
    expected = [
        (1, "z", 6.0, 7.0, 0.12),
        *((n + 2, f"c{n:02}", 2.0, 0.0, 0.04) for n in range(19)),
    ]
    top_cells = run("top_loaded_cells", cell_kpi_history=history)
    assert_same_rows(top_cells, [(MONDAY, "4G", *row) for row in expected])


def test_weekly_growth_uses_calendar_days(run):
    volumes = {0: 10, 1: None, 7: 15, 8: 6}
    history = [
        make_kpi_row("s", "a", "4G", "10:00", vol, on=day_offset)
        for day_offset, vol in volumes.items()
    ]
    assert_same_rows(
        run("site_weekly_growth", cell_kpi_history=history),
        [
            (day(0), "s", 10.0, None, None, 10.0, 1),
            (day(1), "s", 0.0, None, None, 5.0, 2),
            (day(7), "s", 15.0, 10.0, 1.5, 7.5, 2),
            (day(8), "s", 6.0, 0.0, None, 10.5, 2),
        ],
    )


def test_volume_anomaly_requires_seven_samples_and_score_above_six(run):
    weekdays = (0, 1, 2, 3, 4, 7, 8)
    volumes = {
        "a": (4, 9, 10, 10, 11, 11, 17),
        "too_few": (9, 10, 10, 11, 11, 99, None),
    }
    history = [
        make_kpi_row("s", cell, "4G", "10:00", vol, on=day_offset)
        for cell, series in volumes.items()
        for day_offset, vol in zip(weekdays, series, strict=True)
    ]
    weekend_row = make_kpi_row("s", "a", "4G", "10:00", 500, on=5)
    anomalies = run("cell_volume_anomalies", cell_kpi_history=[*history, weekend_row])
    assert_same_rows(
        anomalies, [("file_60", "a", at("2025-03-18 10:00"), 17.0, 10.0, 1.0, 7.0)]
    )


def test_clustering_iterates_until_convergence(run, monkeypatch):
    monkeypatch.setattr(profiles, "FIRST_ITERATIONS", 1)
    monkeypatch.setattr(profiles, "RESTARTS", 1)
    shares = {f"c{n}": (n / 40) ** 3 for n in range(1, 40)}
    history = [
        make_kpi_row("s", cell, "4G", time, vol)
        for cell, share in shares.items()
        for time, vol in (("08:00", share), ("20:00", 1 - share))
    ]
    rows = run("cell_profile_clusters", cell_kpi_history=history).collect()
    clusters = [
        [shares[row.cell] for row in rows if row.cluster_id == n] for n in range(4)
    ]
    centroids = [sum(cluster) / len(cluster) for cluster in clusters]
    for row in rows:
        assert row.cluster_id == min(
            range(4), key=lambda n: abs(centroids[n] - shares[row.cell])
        )


def make_database_feed(readings: dict[int, list[tuple]]) -> dict[str, list[dict]]:
    """Build feeds from hourly (Mbit, load) readings per cell, starting at 10:00.

    The tens digit of a cell ID identifies its base station and site.
    """
    counters = [
        {"source_table": "T", "db_instance": 1, "lncel_id": cell}
        | {"period_start_time": f"{MONDAY} {hour}:00:00"}
        | {"ip_tput_vol_dl_qci_9": mbit and mbit * 1e6, "dl_prb_util_tti_mean": load}
        for cell, series in readings.items()
        for hour, (mbit, load) in enumerate([*series, (99, 99)], start=10)
    ]
    network_objects = [
        (
            cell,
            MONDAY,
            1,
            f"NET-1/MRBTS-{cell // 10}/LNCEL-{cell}",
            f"13_10{cell // 10}",
        )
        for cell in readings
    ]
    return {"db_counters": counters, "network_objects": network_objects}


def test_traffic_rolls_up_equipment_hierarchy(run):
    volumes = {11: (3600, 7200), 12: (10800, None), 21: (0, 36000)}
    feeds = make_database_feed(
        {cell: [(mbit, None) for mbit in series] for cell, series in volumes.items()}
    )
    assert_same_rows(
        run("object_tree_traffic", **feeds),
        [
            (MONDAY, "NET-1", 1, 3, 57600.0, 12.0),
            (MONDAY, "NET-1/MRBTS-1", 2, 2, 21600.0, 4.0),
            (MONDAY, "NET-1/MRBTS-2", 2, 1, 36000.0, 10.0),
        ],
    )


def test_congested_cell_is_rebalanced_only_if_mean_load_is_below_80(run):
    loads = {11: (90, 90), 12: (70, 80), 13: (70, 79), 21: (None, 85)}
    feeds = make_database_feed(
        {cell: [(1, load) for load in series] for cell, series in loads.items()}
    )
    review = run("cell_capacity_review", **feeds).withColumn(
        "busy_period", F.hour("busy_period")
    )
    assert_same_rows(
        review.drop("file_date", "site", "cell", "user_thrput"),
        [
            (11, 2, 2, 90.0, 10, 12, 70.0, "expand"),
            (12, 2, 1, 80.0, 11, 13, 79.0, "rebalance"),
            (13, 2, 0, 79.0, 11, 12, 80.0, "none"),
            (21, 1, 1, 85.0, 11, None, None, "expand"),
        ],
    )


def test_weekly_tier_utilization_counts_each_link_once(spark):
    catalog = [
        make_link_row(1, 60.0),
        make_link_row(1, 100.0),
        make_link_row(2, None),
        make_link_row(3, 999.0),
    ]
    rates = {(1, 0): [10, 30], (2, 0): [25, 10], (1, 6): [35], (2, 7): [8]}
    weekly_df = link_load.weekly_tier_utilization(
        *make_planning_input(spark, catalog, rates)
    )
    assert_same_rows(
        weekly_df,
        [
            (day(0), *"ABC", "IN", 2, 100.0, 40.0, 60.0, 0.4),
            (day(7), *"ABC", "IN", 1, 0.0, 8.0, 8.0, None),
        ],
    )


def test_congestion_requires_three_consecutive_slots_at_80_percent(spark):
    catalog = [make_link_row(1, 50.0), make_link_row(1, 100.0), make_link_row(2, 0.0)]
    rates = {(1, 0): [80, 95, 80, 79.9, 90, 90, None, 90], (2, 0): [9, 9, 9]}
    episodes = link_load.congestion_episodes(
        *make_planning_input(spark, catalog, rates)
    )
    assert_same_rows(episodes, [(1, "IN", slot(0), slot(2), 3, 0.95)])


def test_top_contributors_returns_five_links_at_earliest_peak(spark):
    catalog = [make_link_row(devif, 1.0) for devif in (1, 2, 3, 4, 5, 6, 6)]
    rates = {(devif, 0): [10] for devif in (2, 3, 4, 5)} | {
        (1, 0): [20, 100],
        (6, 0): [20],
    }
    contributors = link_load.top_contributors(
        *make_planning_input(spark, catalog, rates)
    )
    ranking = [(1, 6, 40.0), (2, 1, 20.0), (3, 2, 10.0), (4, 3, 10.0), (5, 4, 10.0)]
    expected = [
        (MONDAY, "A", "IN", rank, devif, slot(0), mbps, 100.0, mbps / 100)
        for rank, devif, mbps in ranking
    ]
    assert_same_rows(contributors, expected)


def test_bundle_is_at_risk_only_when_peak_exceeds_failover_capacity(spark):
    catalog = [
        make_link_row(1, 100.0),
        make_link_row(1, 10.0),
        make_link_row(2, 40.0),
        make_link_row(3, 20.0),
    ]
    catalog += [
        make_link_row(4, 5.0, far=""),
        make_link_row(5, 5.0, far=""),
        make_link_row(6, 5.0, far="q v"),
    ]
    rates = {(1, 0): [50, 10], (2, 0): [10, 30], (1, 1): [61], (4, 0): [9], (6, 0): [9]}
    assert_same_rows(
        link_load.failover_headroom(*make_planning_input(spark, catalog, rates)),
        [
            (day(0), "r", "s", "IN", 3, 160.0, 60.0, 60.0, False),
            (day(1), "r", "s", "IN", 3, 160.0, 60.0, 61.0, True),
        ],
    )


def test_capacity_trend_uses_calendar_days(spark):
    peaks = {
        1: {0: 10, 1: 20, 3: 40},
        2: {0: 7, 1: 7, 2: 7},
        3: {0: 80, 1: 90, 2: 100},
        4: {0: 1},
    }
    rates = {
        (devif, day_offset): [1, peak]
        for devif, days in peaks.items()
        for day_offset, peak in days.items()
    }
    assert_same_rows(
        link_load.capacity_trend(
            *make_planning_input(
                spark, [make_link_row(devif, 100.0) for devif in peaks], rates
            )
        ),
        [
            (1, "IN", 3, 10.0, 40.0, 100.0, 6.0),
            (2, "IN", 3, 0.0, 7.0, 100.0, None),
            (3, "IN", 3, 10.0, 100.0, 100.0, 0.0),
        ],
    )


def test_invalid_rates_and_spikes_are_flagged_regardless_of_sample_size(run):
    rates = {1: [-5], 2: [20, 2000, 20], 3: [20, 21, 600, 19, 20]}
    polls = [
        {
            "devif": devif,
            "ifspeed": 10**6,
            "sample_time": str(slot(n)),
            "input_bps": mbps * 1e6,
        }
        for devif, series in rates.items()
        for n, mbps in enumerate(series)
    ]
    catalog = [make_link_row(devif, 1000.0) for devif in rates]
    anomalies = run("link_anomaly_model", link_traffic=polls, link_catalog=catalog)
    expected = [(1, -5.0), (2, 2000.0), (3, 600.0)]
    assert_same_rows(
        anomalies.filter("verdict = 'polling_fault'").select("devif", "mbps"), expected
    )


def test_coverage_grid_floors_coordinates_and_breaks_ties_by_name(run):
    records = [
        make_segment(1, "b", -90, -0.001, 0.011),
        make_segment(2, "a", -101, -0.009, 0.019),
        make_segment(3, None, None, -0.005, 0.015, imsi="2"),
        make_segment(4, "b", -50, -0.001, 0.011, start=1),
        make_segment(5, "c", -50, 0.0, 0.0),
        make_segment(6, None, None, 180.0, 0.0),
    ]
    expected = [(-1, 1, 3, 2, -95.5, "a"), (18000, 0, 1, 1, None, None)]
    assert_same_rows(run("coverage_grid", session_records=records), expected)


def test_diagonally_adjacent_weak_tiles_form_one_coverage_hole(run):
    rsrp_by_tile = {
        (0, 1): [-110],
        (1, 0): [-95, -107],
        (2, 1): [-120],
        (3, 1): [-100],
        (4, 1): [-101],
    }
    records = [
        make_segment(
            100 * x + n, f"c{x}", rsrp, (x + 0.5) / 500, (y + 0.5) / 500, imsi=str(n)
        )
        for (x, y), series in rsrp_by_tile.items()
        for n, rsrp in enumerate(series)
    ]
    expected = [(0, 1, 3, 4, 2, -108.5, "c1"), (4, 1, 1, 1, 1, -101.0, "c4")]
    assert_same_rows(run("coverage_holes", session_records=records), expected)


def test_cell_overshoot_counts_samples_beyond_midpoint_plus_margin(run):
    positions_by_cell = {
        "13_101_a": (1, 1, 1, 3.04, 4),
        "13_102_a": (5,),
        "nameless": (4,),
    }
    records = [
        make_segment(n, label, x=position / 100, y=0.0, imsi=label.replace("n", "0"))
        for label, positions in positions_by_cell.items()
        for n, position in enumerate(positions)
    ]
    assert_same_rows(
        run("cell_overshoot", session_records=records),
        [
            ("13_101_a", "13_101", 0.01, 0.0, 5, 2.808 * STEP_M, 1, "13_102"),
            ("13_102_a", "13_102", 0.05, 0.0, 1, 0.0, 0, None),
        ],
    )


def test_reconciliation_merges_repeated_dst_hour(run):
    def to_epoch_ms(utc_time: str) -> int:
        return int(at(f"2025-04-06 {utc_time}+00:00").timestamp()) * 1000

    def make_counter_row(time: str, kbit: int) -> dict:
        return {
            "file_name": "HOST1_pmresult_1911816247_15_202504052300_202504052315.csv.gz",
            "result_time": time,
            "object_name": "gNodeB Function Name=13_101_5G",
            "readings": [{"counter_id": "1911816643", "reading": str(kbit)}],
        }

    volumes = {"02:30": 1_000_000, "03:30": 500_000, "04:30": None}
    records = [
        make_segment(1, "13_101_a", start=to_epoch_ms(utc), volume=vol)
        for utc, vol in volumes.items()
    ]
    readings = {
        "05 23:00": 40_000,
        "05 23:45": 8_000,
        "05 22:00": 1_000,
        "06 00:00": 99,
    }
    counters = [
        make_counter_row(f"2025-04-{time}", kbit) for time, kbit in readings.items()
    ]
    assert_same_rows(
        run(
            "session_counter_reconciliation",
            session_records=records,
            counter_rows=counters,
        ),
        [
            ("13_101", at("2025-04-05 22:00"), None, 1.0, None),
            ("13_101", at("2025-04-05 23:00"), 12.0, 48.0, 0.25),
            ("13_101", at("2025-04-06 00:00"), 0.0, None, None),
        ],
    )
