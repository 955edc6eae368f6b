"""Test JDBC sources and targets using in-memory Derby databases embedded in the Spark JVM."""

import re
import uuid
from datetime import date

import pytest

from tests.building import at, read_decoded_messages, make_df
from tests.comparing import assert_matches_sql, assert_same_rows
from towerline.cli import hour_range, main
from towerline.plans.sessions import FLAT_SCHEMA
from towerline.queries.sessions_sql import FIRST_CELL_ROWS
from towerline.sinks.targets import JdbcTarget, write_ignore_conflicts
from towerline.sinks.warehouse import Warehouse
from towerline.sources.jdbc import Database, read_jdbc_slice, read_jdbc_snapshot
from towerline.sources.session_messages import FolderEndpoint
from towerline.streaming.session_feed import run_session_feed


@pytest.fixture
def database_with(spark):
    def create_database(*statements: str) -> Database:
        url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
        connection = spark._jvm.java.sql.DriverManager.getConnection(url)
        for statement in statements:
            connection.createStatement().execute(statement)
        connection.close()
        return Database(url, connections=2)

    return create_database


@pytest.fixture
def instances(database_with) -> dict[int, Database]:
    """Create two synthetic management databases, each with one cell and three hours of counters."""
    return {
        n: database_with(
            "CREATE TABLE OBJECTS (CO_GID DECIMAL(15), CO_DN VARCHAR(99), CO_NAME VARCHAR(99))",
            f"INSERT INTO OBJECTS VALUES ({n}, 'NET-1/MRBTS-1/LNCEL-{n}', '13S_10{n}-1')",
            f"INSERT INTO OBJECTS VALUES ({n}00, 'NET-1', 'root'), (NULL, NULL, 'no id')",
            "CREATE TABLE VOLUME (PERIOD_START_TIME TIMESTAMP, LNCEL_ID DECIMAL(15), "
            "IP_TPUT_VOL_DL_QCI_9 DECIMAL(20, 2))",
            *(
                f"INSERT INTO VOLUME VALUES ('2025-04-05 {hour}:00:00', {n}, {hour}000000)"
                for hour in (10, 11, 12)
            ),
        )
        for n in (1, 2)
    }


def test_snapshot_reads_are_range_partitioned_and_unioned(spark, instances):
    objects = read_jdbc_snapshot(spark, instances, "OBJECTS", split_by="CO_GID")
    assert objects.rdd.getNumPartitions() == 4
    expected = [(n, gid) for n in (1, 2) for gid in (n, n * 100, None)]
    assert_same_rows(objects.select("db_instance", "co_gid"), expected)


def test_hour_filter_is_pushed_down(spark, instances):
    df = read_jdbc_slice(spark, instances, "VOLUME", hour_range("2025-04-05T11"))
    assert (
        "*GreaterThanOrEqual(PERIOD_START_TIME" in df._jdf.queryExecution().toString()
    )
    assert_same_rows(
        df, [("2025-04-05 11:00:00", n, 11e6, n, "VOLUME") for n in (1, 2)]
    )


def test_database_extract_to_kpis_end_to_end(spark, instances, warehouse, tmp_path):
    config = tmp_path / "site.toml"
    config.write_text(f"""
        warehouse = "{warehouse.root}"
        object_table = "OBJECTS"
        counter_tables = ["VOLUME"]
        databases.1.url = "{instances[1].url}"
        databases.2.url = "{instances[2].url}"
    """)
    for job in (
        "object-inventory --days 2025-04-05",
        "database-extract --run-time 2025-04-05T17:20",
        "database-extract --run-time 2025-04-05T18:20",
        "database-kpis --days 2025-04-05 --from-warehouse",
    ):
        assert main([*job.split(), "--config", str(config)], spark) == 0
    kpis = spark.read.parquet(warehouse.table("cell_kpi_db"))
    expected = [(f"13S_10{n}", at("2025-04-05 11:00"), 11.0) for n in (1, 2)]
    assert_same_rows(kpis.select("site", "period_start_time", "vol"), expected)


def test_only_missing_keys_are_inserted(spark, database_with):
    ddl = 'CREATE TABLE TARGET ("id" BIGINT PRIMARY KEY, "day" DATE, "v" DOUBLE)'
    target = JdbcTarget(database_with(ddl), "TARGET", 2)
    schema = "id bigint, day date, v double"
    day = date(2025, 4, 5)
    for ids, value in ((range(5), 1.0), (range(3, 7), 2.0)):
        df = make_df(spark, schema, [(n, day, value) for n in ids])
        write_ignore_conflicts(df, target, ["id"], "day")
    expected = [(n, day, 1.0 if n < 5 else 2.0) for n in range(7)]
    assert_same_rows(target.read(spark, schema), expected)


def test_replaying_session_stream_to_jdbc_is_idempotent(
    spark, small, database_with, tmp_path
):
    columns = re.sub(r"(\w+) (\w+)", r'"\1" \2', f"{FLAT_SCHEMA}, session_date date")
    ddl = f'CREATE TABLE SESSIONS ({columns}, PRIMARY KEY ("id"))'
    target = JdbcTarget(
        database_with(ddl.replace("string", "VARCHAR(999)")), "SESSIONS"
    )
    decoded = read_decoded_messages(spark, small)
    for run_name in ("first", "second"):
        warehouse = Warehouse(str(tmp_path / run_name))
        stored = run_session_feed(spark, [FolderEndpoint(small)], target, warehouse)
        assert_matches_sql(stored, FIRST_CELL_ROWS, session_records=decoded)
