"""Jobs that publish the link catalog."""

from pyspark.sql import DataFrame

from towerline.errors import MissingInputError
from towerline.plans.catalog import (
    get_latest_catalog,
    keyed_catalog,
    with_catalog_version,
)
from towerline.sinks.warehouse import Warehouse


def require_catalog(catalog: DataFrame) -> DataFrame:
    """Return the latest catalog, or raise if there is none so jobs don't publish empty results."""
    if with_catalog_version(catalog).isEmpty():
        raise MissingInputError("the link catalog has no numbered version")
    return get_latest_catalog(catalog)


def publish_keyed_catalog(catalog: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the published catalog table and its JSON Lines extract with the latest version.

    ``catalog`` is the ``link_catalog`` table or the output of ``read_catalog_files``.
    """
    keyed = keyed_catalog(require_catalog(catalog))
    path = warehouse.table("keyed_link_catalog")
    keyed.write.parquet(path, mode="overwrite")
    stored = keyed.sparkSession.read.schema(keyed.schema).parquet(path)
    stored.select("row_json").write.mode("overwrite").text(
        warehouse.extract("keyed_link_catalog")
    )
    return stored
