"""Directory layout for job outputs."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from towerline.scratch import new_scratch_path
from towerline.sinks.partitioned import OwnedPartitions, write_parquet
from towerline.sources.tables import Schema, get_partition_folders, read_parquet


@dataclass(frozen=True)
class Warehouse:
    """Paths under ``root`` for tables, CSV extracts, rejected input, findings and checkpoints."""

    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the shared scratch directory, for a standalone run."""
        return cls(new_scratch_path(spark))

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def extract(self, name: str) -> str:
        return f"{self.root}/extracts/{name}"

    def quarantine(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def findings(self, name: str) -> str:
        return f"{self.root}/findings/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def store(
        self,
        df: DataFrame,
        name: str,
        partition_col: str,
        owned_partitions: OwnedPartitions = None,
        bulky: bool = False,
    ) -> DataFrame:
        """Overwrite the run's date partitions in table ``name`` and return the written rows."""
        return write_parquet(
            df, self.table(name), partition_col, owned_partitions, bulky
        )

    def load(
        self,
        spark: SparkSession,
        name: str,
        schema: Schema,
        partition_col: str,
        periods: OwnedPartitions,
    ) -> DataFrame:
        """Read the given day or hour partitions of table ``name``, or all of them if ``None``."""
        return read_parquet(
            spark,
            self.table(name),
            schema,
            get_partition_folders(partition_col, periods),
        )
