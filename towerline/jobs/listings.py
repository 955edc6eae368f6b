"""Build the daily network element table from downloaded listings."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerline.days import Days
from towerline.scratch import run_concurrently, staged
from towerline.sinks.partitioned import write_delimited, write_parquet
from towerline.sinks.warehouse import Warehouse
from towerline.sources import listings

log = logging.getLogger(__name__)


def publish_element_listing(
    deliveries: DataFrame, warehouse: Warehouse, days: Days | None = None
) -> DataFrame:
    """Write each day's devices and ports as uncompressed CSV, and report rejected downloads."""
    listings_df = listings.with_listing_fields(deliveries)
    target_days = None if days is None else [f"{day:%Y%m%d}" for day in days]
    if target_days is not None:
        listings_df = listings_df.filter(F.col("listing_day").isin(target_days))
    parsed_df = listings.read_ragged_listing(listings_df)

    def write_elements() -> DataFrame:
        elements_df = staged(listings.extract_listing_elements(parsed_df))
        path = warehouse.extract("element_listing")
        write_delimited(elements_df, path, ["listing_day"], target_days, gzip=False)
        return elements_df.drop("listing_day")

    def report_errors() -> None:
        path = warehouse.findings("rejected_listings")
        rejected_df = write_parquet(
            listings.rejected_listings(parsed_df), path, "listing_day", target_days
        )
        if count := rejected_df.count():
            log.error("%d element listings were rejected; %s says why", count, path)

    return run_concurrently(deliveries.sparkSession, write_elements, report_errors)[0]
