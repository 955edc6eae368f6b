"""Test the CLI and the deployment configuration."""

import gzip
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows
from towerline import cli
from towerline.commands import COMMANDS
from towerline.deployment import Deployment
from towerline.scratch import run_concurrently
from towerline.sinks.targets import JdbcTarget, ParquetTarget


def test_query_writes_parquet_output(spark, small, tmp_path):
    output = str(tmp_path / "result")
    arguments = ["query", "link_catalog_clean", "--feeds", small, "--output", output]
    assert cli.main(arguments, spark) == 0
    assert spark.read.parquet(output).count() > 0


# Job chains in dependency order, keyed by a table that the chain populates.
COMMAND_CHAINS = {
    "tables/access_report_15min": [
        "object-inventory --days 2025-04-05",
        "cell-inventory --from-warehouse",
        "database-extract --hours 2025-04-05T00..2025-04-05T23",
        "database-merge --from-warehouse",
        "database-kpis",
        "counter-kpis --minutes 15 --days 2025-04-05",
        "access-report --minutes 15 --from-warehouse",
    ],
    "tables/access_report_hourly": [
        "counter-ledger",
        "capacity-review",
        "access-from-counters",
    ],
    "tables/cell_kpi_15min": ["counter-ingest", "counter-feed --minutes 15"],
    "tables/bandwidth_weekly": ["bandwidth-daily --rules v3", "bandwidth-weekly"],
    "tables/link_matrix": [
        "link-series --rules v3",
        "link-matrices --days 2025-04-05",
        "link-analysis --analysis parallel_link_failover --days 2025-04-05",
    ],
    "tables/link_samples": ["keyed-catalog", "element-listing", "link-samples"],
    "tables/interface_changes": ["interface-history", "interface-changes"],
    "tables/latency_samples": ["live-latency", "latency-load", "latency-alarms"],
    "tables/session_rows_all": ["session-rollups", "session-feed --keep-replays"],
    "tables/live_tier_peaks": ["live-cell-kpis", "live-links"],
    "tables/subscriber_sessions": ["live-sessions", "session-outcomes"],
}


def test_every_job_runs(spark, small, tmp_path):
    def run_chain(index: int, table: str) -> int:
        warehouse = tmp_path / str(index)
        for job in COMMAND_CHAINS[table]:
            assert (
                cli.main(
                    f"{job} --feeds {small} --warehouse {warehouse}".split(), spark
                )
                == 0
            )
        return spark.read.parquet(str(warehouse / table)).count()

    assert {job.split()[0] for jobs in COMMAND_CHAINS.values() for job in jobs} == set(
        COMMANDS
    )
    assert all(
        run_concurrently(
            spark, *(partial(run_chain, *chain) for chain in enumerate(COMMAND_CHAINS))
        )
    )


def test_missing_day_returns_missing_input_exit_code(spark, small, warehouse):
    arguments = f"bandwidth-daily --feeds {small} --warehouse {warehouse.root} --days 2020-01-01"
    assert cli.main(arguments.split(), spark) == cli.EXIT_MISSING_INPUT


@pytest.mark.parametrize(
    "period", ["--days 2025-02-30", "--days 2025-01-01 --run-time 2025-01-01"]
)
def test_rejects_invalid_or_ambiguous_period(period):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(f"counter-feed --minutes 15 {period}".split())


def test_scheduled_runs_ingest_new_files_from_landing_folder(
    spark, tmp_path, warehouse
):
    landing, dictionary, config = (
        tmp_path / name for name in ("landing", "ids.csv", "site.toml")
    )
    landing.mkdir()
    dictionary.write_text(
        "table_id;Id;Counter\n1526726664;1;bits\n1526726705;2;users\n"
    )
    config.write_text(f"landing = '{landing}'\ndictionary = '{dictionary}'")

    def write_file_and_run(family: str, counter: str, value: float):
        text = (
            f"{counter},Result Time,Object Name\n"
            f'{value},2025-04-07 23:45,"Cell Name=13_101_4G_A-1, eNodeB ID=1"'
        )
        name = f"HOST1_pmresult_{family}_15_202504072345_202504080000.csv.gz"
        (landing / name).write_bytes(gzip.compress(text.encode()))
        job = f"counter-feed --minutes 15 --run-time 2025-04-08T11:00 --config {config}"
        assert cli.main(f"{job} --warehouse {warehouse.root}".split(), spark) == 0
        kpis = spark.read.parquet(warehouse.table("cell_kpi_15min"))
        return kpis.select("file_date", "vol", "user_thrput")

    day = date(2025, 4, 7)
    assert_same_rows(
        write_file_and_run("1526726664", "1526728261", 9e9), [(day, 9000.0, None)]
    )
    assert_same_rows(
        write_file_and_run("1526726705", "1526727379", 4), [(day, 9000.0, 2.5)]
    )


def test_example_deployment_loads_and_redacts_passwords(spark, monkeypatch):
    # Dummy password for this test only.
    monkeypatch.setenv("ANALYTICS_PASSWORD", "not-a-real-one")
    deployment = Deployment.load(
        spark, Path(__file__).parents[1] / "deployment.example.toml"
    )
    target = deployment.target("session_rows")
    assert isinstance(target, JdbcTarget) and isinstance(
        deployment.target("other"), ParquetTarget
    )
    assert target.database.options["password"] == "not-a-real-one"
    assert "not-a-real-one" not in repr(target)
    assert [endpoint.broker_id for endpoint in deployment.endpoints()] == ["north"]


def test_every_job_and_query_is_documented():
    docs_dir = Path(__file__).parents[1] / "docs"
    jobs_doc, queries_doc = (
        (docs_dir / name).read_text() for name in ("jobs.md", "queries.md")
    )
    assert [name for name in COMMANDS if f"`{name}" not in jobs_doc] == []
    assert [
        name for name in cli.discover_queries() if f"`{name}`" not in queries_doc
    ] == []
