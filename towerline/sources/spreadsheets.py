"""Manually maintained reference data, saved as semicolon-delimited CSV in any column order."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline.operators.cleaning import coerce_numeric
from towerline.sources import packed_csv
from towerline.sources.deliveries import read_landing_folder

CATALOG_FILE_NAME_PATTERN = r"network_headers_v(\d+)\.csv\z"
# Maps CSV header names to output column names.
CATALOG_HEADER_MAP = {
    "Empresa": "empresa",
    "Instancia 0": "instancia_0",
    "Instancia 1": "instancia_1",
    "Instancia 2": "instancia_2",
    "Localidad A": "localidad_a",
    "Extremo A": "extremo_a",
    "Pta A": "pta_a",
    "Descripcion": "descripcion",
    "Localidad B": "localidad_b",
    "Extremo B": "extremo_b",
    "Pta B": "pta_b",
    "Capacidad": "capacidad",
    "Devif": "devif",
}
DICTIONARY_HEADER_MAP = {
    "table_id": "table_id",
    "Id": "counter_id",
    "Counter": "counter_name",
}


def _read_csv_strict(
    files_df: DataFrame, header_map: Mapping[str, str], required: Iterable[str]
) -> DataFrame:
    """Read CSV files, failing on invalid ones: skipping would silently revert to an older version."""
    chunks_df = packed_csv.read_packed_csv(
        files_df.drop("landed_at"), "plain", delimiter=";"
    )
    validated_df = packed_csv.require_readable(
        packed_csv.flag_missing_headers(chunks_df, required)
    )
    return packed_csv.select_by_header(validated_df, header_map)


def read_catalog_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all numbered versions of the link catalog in a folder as the ``link_catalog`` feed."""
    files_df = read_landing_folder(spark, folder).filter(
        F.col("file_name").rlike(CATALOG_FILE_NAME_PATTERN)
    )
    catalog_df = _read_csv_strict(files_df, CATALOG_HEADER_MAP, required=["Extremo A"])
    return coerce_numeric(catalog_df, ["capacidad"], strict=True).withColumn(
        "devif", F.col("devif").cast("decimal(19,0)").cast("long")
    )


def read_dictionary_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the list of radio counters as the ``counter_dictionary`` feed."""
    files_df = read_landing_folder(spark, path)
    return _read_csv_strict(
        files_df, DICTIONARY_HEADER_MAP, DICTIONARY_HEADER_MAP
    ).drop("file_name")
