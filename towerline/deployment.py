"""Deployment configuration: feed locations and database connections, loaded from a TOML file.

See ``deployment.example.toml``. ``${NAME}`` in any string value is expanded from the environment,
which keeps passwords out of the file.
"""

import os
import tomllib
from collections.abc import Iterable, Mapping
from functools import partial
from pathlib import Path
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline.days import Days, Hours
from towerline.schemas import KNOWN_COUNTERS
from towerline.scratch import run_concurrently, staged
from towerline.sinks.targets import (
    WRITE_BATCH_SIZE,
    JdbcTarget,
    ColumnLimits,
    ParquetTarget,
    Target,
)
from towerline.sinks.warehouse import Warehouse
from towerline.sources.daily_files import read_snapshot_files, read_traffic_files
from towerline.sources.deliveries import read_landing_folder, stream_landing_folder
from towerline.sources.jdbc import Database, read_jdbc_slice, read_jdbc_snapshot
from towerline.sources.session_decoding import RecordSchema
from towerline.sources.session_messages import Endpoint, FolderEndpoint, KafkaEndpoint
from towerline.sources.spreadsheets import read_catalog_files, read_dictionary_file
from towerline.sources.tables import read_table, stream_table

# Feeds that can also be read from raw files: feed name -> (config key for the path, reader).
_FILE_FEEDS = {
    "landed_files": ("landing", read_landing_folder),
    "link_catalog": ("catalog", read_catalog_files),
    "counter_dictionary": ("dictionary", read_dictionary_file),
    "link_traffic": ("traffic_files", read_traffic_files),
    "interface_snapshots": ("snapshot_files", read_snapshot_files),
}


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_expand_env_vars(item) for item in value]
    return os.path.expandvars(value) if isinstance(value, str) else value


class Deployment:
    """The sources and sinks used by jobs. Any that are not configured default to Parquet tables."""

    def __init__(self, spark: SparkSession, settings: Mapping[str, Any]) -> None:
        self.spark = spark
        self._settings = settings

    @classmethod
    def load(
        cls, spark: SparkSession, path: Path | None, **overrides: str | None
    ) -> Self:
        config = (
            _expand_env_vars(tomllib.loads(path.read_text(encoding="utf-8")))
            if path
            else {}
        )
        return cls(
            spark, config | {key: value for key, value in overrides.items() if value}
        )

    def _required(self, name: str) -> Any:
        if name not in self._settings:
            raise ValueError(f"this job needs the setting '{name}'")
        return self._settings[name]

    @property
    def feeds(self) -> str:
        return self._required("feeds")

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self._required("warehouse"))

    @property
    def counter_tables(self) -> list[str]:
        return self._settings.get("counter_tables", [])

    @property
    def static_tables(self) -> list[str]:
        return self._settings.get("static_tables", [])

    @property
    def latency_tasks(self) -> list[str]:
        return list(map(str, self._settings.get("latency_tasks", [])))

    @property
    def listed_counters(self) -> list[str]:
        extra_counters = [
            name.lower() for name in self._settings.get("extra_counters", [])
        ]
        return list(dict.fromkeys([*KNOWN_COUNTERS, *extra_counters]))

    def feed(self, name: str) -> DataFrame:
        config_key, reader = _FILE_FEEDS.get(name, (None, None))
        if config_key in self._settings:
            return reader(self.spark, self._settings[config_key])
        return read_table(self.spark, self.feeds, name)

    def stream(self, name: str) -> DataFrame:
        if name == "landed_files" and "landing" in self._settings:
            return stream_landing_folder(self.spark, self._settings["landing"])
        return stream_table(
            self.spark, self.feeds, name, self._settings.get("files_per_batch")
        )

    def _instances(self) -> dict[int, Database]:
        configs = self._required("databases")
        return {
            int(instance_id): Database(**config)
            for instance_id, config in configs.items()
        }

    def _read_once(self, dfs: Iterable[DataFrame]) -> list[DataFrame]:
        """Materialize live tables in staging so that every step of a job sees the same rows."""
        return run_concurrently(self.spark, *(partial(staged, df) for df in dfs))

    def snapshots(
        self, table: str, days: Days | None, split_by: str | None
    ) -> list[DataFrame]:
        """Snapshot a table on each database instance, using the run's one day as snapshot date."""
        if days is None or days.first != days.last:
            raise ValueError(
                "a database shows only its present state; name that one day"
            )
        snapshot_date = F.lit(days.first)
        snapshot_dfs = (
            read_jdbc_snapshot(self.spark, {instance_id: database}, table, split_by)
            for instance_id, database in self._instances().items()
        )
        return self._read_once(
            df.withColumn("snapshot_date", snapshot_date) for df in snapshot_dfs
        )

    def object_sources(self, days: Days | None) -> list[DataFrame]:
        if "object_table" not in self._settings:
            return [self.feed("network_objects")]
        return self.snapshots(self._settings["object_table"], days, split_by="CO_GID")

    def counter_sources(self, hours: Hours | None) -> list[DataFrame]:
        """Read the counter tables for ``hours`` plus the next hour, which closes the last one."""
        if not self.counter_tables:
            return [self.feed("db_counters")]
        if hours is None:
            raise ValueError("name the hours to extract from the databases")
        return self._read_once(
            read_jdbc_slice(self.spark, self._instances(), table, hours.and_next())
            for table in self.counter_tables
        )

    def target(self, name: str, *partition_by: str) -> Target:
        config = dict(self._settings.get("targets", {}).get(name, {}))
        if not config:
            return ParquetTarget(
                self.warehouse.table(name), partition_by, WRITE_BATCH_SIZE
            )
        table = config.pop("table")
        limits = ColumnLimits(**config.pop("limits", {}))
        return JdbcTarget(Database(**config), table, limits=limits)

    def endpoints(self) -> list[Endpoint]:
        clusters = [
            KafkaEndpoint(**cluster) for cluster in self._settings.get("kafka", [])
        ]
        return clusters or [
            FolderEndpoint(self.feeds, self._settings.get("files_per_batch"))
        ]

    def record_schema(self) -> RecordSchema | None:
        config = self._settings.get("record_schema")
        if config is None:
            return None
        return RecordSchema(
            Path(config["descriptor_set"]).read_bytes(), config["message"]
        )
