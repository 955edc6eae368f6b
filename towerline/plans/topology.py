"""Graph analysis of the transport network, with catalog devices as nodes and links as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerline.functions.numbers import or_zero
from towerline.operators import graph
from towerline.plans.catalog import UNKNOWN_LABEL
from towerline.scratch import as_lookup, staged

CORE_TIER = "TRONCAL"


class Topology:
    """Device graph over a cleaned catalog, which is materialized once and reused by all queries."""

    def __init__(self, links: DataFrame) -> None:
        in_core = (F.upper("instancia_0") == CORE_TIER).alias("in_core")
        self._rows = staged(
            links.select("extremo_a", "extremo_b", "devif", "capacidad", in_core)
        )

    def _devices(self) -> DataFrame:
        endpoints = self._rows.select(
            F.explode(F.array("extremo_a", "extremo_b")).alias("node")
        )
        return endpoints.filter(F.col("node") != UNKNOWN_LABEL).distinct()

    def _core(self) -> DataFrame:
        core_endpoints = self._rows.filter("in_core").select(
            F.col("extremo_a").alias("node")
        )
        return core_endpoints.filter(F.col("node") != UNKNOWN_LABEL).distinct()

    def _pairs(self) -> DataFrame:
        """Return undirected edges with their distinct link count and total capacity (``width``)."""
        device_a = F.col("extremo_a")
        device_b = F.col("extremo_b")
        return (
            self._rows.filter(
                (device_a != UNKNOWN_LABEL)
                & (device_b != UNKNOWN_LABEL)
                & (device_a != device_b)
            )
            .groupBy(
                F.least(device_a, device_b).alias("src"),
                F.greatest(device_a, device_b).alias("dst"),
                "devif",
            )
            .agg(
                F.max(F.when(F.col("capacidad") > 0, F.col("capacidad"))).alias(
                    "capacidad"
                )
            )
            .groupBy("src", "dst")
            .agg(
                F.count("*").alias("links"),
                F.max("devif").alias("devif"),
                F.sum("capacidad").alias("width"),
            )
        )

    def components(self) -> DataFrame:
        """Return each device's degree and connected component, labeled by its smallest device name."""
        components = graph.connected_components(self._devices(), self._pairs())
        sizes = components.groupBy("component").agg(
            F.count("*").alias("component_size")
        )
        degrees = (
            graph.symmetrize_edges(self._pairs())
            .groupBy(F.col("src").alias("node"))
            .count()
        )
        return (
            components.join(as_lookup(sizes), "component")
            .join(degrees, "node", "left")
            .select(
                F.col("node").alias("device"),
                "component",
                "component_size",
                or_zero("count").alias("neighbours"),
            )
        )

    def hops_to_core(self) -> DataFrame:
        """Return each device's nearest core router and hop count, or nulls if none is reachable."""
        nearest = graph.nearest_source(self._core(), self._pairs())
        return (
            self._devices()
            .join(nearest, "node", "left")
            .toDF("device", "hops", "nearest_core")
        )

    def bottlenecks(self) -> DataFrame:
        """Return the bottleneck bandwidth of each non-core device's widest path to the core."""
        widest_paths = graph.widest_paths(
            self._core(), self._pairs().dropna(subset=["width"])
        )
        non_core_devices = self._devices().join(self._core(), "node", "left_anti")
        return non_core_devices.join(widest_paths, "node", "left").toDF(
            "device", "bottleneck_mbps"
        )

    def single_points_of_failure(self) -> DataFrame:
        """Return bridges with no parallel link, and how many devices each failure would disconnect."""
        single_link_edges = self._pairs().filter(F.col("links") == 1)
        return (
            graph.find_bridges(self._pairs())
            .join(single_link_edges, ["src", "dst"])
            .select("src", "dst", "devif", "cut_off")
            .toDF("device_a", "device_b", "devif", "devices_cut_off")
        )
