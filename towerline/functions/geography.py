"""Great-circle distance and nearest-neighbour search over a bounded set of places."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EARTH_RADIUS_M = 6_371_000

# Unit-sphere distances that are equal to this many decimal places are treated as ties.
_DECIMALS = 12
_MAX_PAIRS_PER_BATCH = 1 << 14

Position = tuple[Column, Column]


def great_circle_m(origin: Position, destination: Position) -> Column:
    """Return the haversine distance in metres between (longitude, latitude) pairs in degrees."""
    (lon1, lat1), (lon2, lat2) = (
        map(F.radians, position) for position in (origin, destination)
    )
    haversine = (
        F.sin((lat2 - lat1) / 2) ** 2
        + F.cos(lat1) * F.cos(lat2) * F.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def nearest_place(position: Position, places: pa.Table) -> Column:
    """Return the nearest ``places`` row (name, longitude, latitude), breaking ties by row order."""
    columns = [column.combine_chunks() for column in places.columns]
    place_structs = pa.StructArray.from_arrays(
        columns, ["name", "longitude", "latitude"]
    )
    place_vectors = _to_unit_vectors(*columns[1:])

    def find_nearest(longitudes: pa.Array, latitudes: pa.Array) -> pa.Array:
        indices = _find_nearest_indices(
            _to_unit_vectors(longitudes, latitudes),
            place_vectors,
            np.arange(len(place_vectors)),
        )
        return place_structs.take(indices)

    return F.arrow_udf(find_nearest, "name string, longitude double, latitude double")(
        *position
    )


def _to_unit_vectors(longitudes: pa.Array, latitudes: pa.Array) -> np.ndarray:
    lon = np.radians(longitudes.to_numpy())
    lat = np.radians(latitudes.to_numpy())
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def _find_nearest_indices(
    points: np.ndarray, place_vectors: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Find each point's nearest place by recursively bisecting points and pruning candidates."""
    centroid = points.mean(axis=0)
    radius = np.linalg.norm(points - centroid, axis=1).max() + 10.0**-_DECIMALS
    distances = np.linalg.norm(place_vectors[candidates] - centroid, axis=1)
    candidates = candidates[distances <= distances.min() + 2 * radius]
    if len(points) == 1 or len(points) * len(candidates) <= _MAX_PAIRS_PER_BATCH:
        chord_lengths = np.linalg.norm(
            points[:, None] - place_vectors[candidates], axis=2
        )
        return candidates[chord_lengths.round(_DECIMALS).argmin(axis=1)]
    nearest_indices = np.empty(len(points), np.intp)
    for half in np.array_split(
        np.argsort(points[:, np.ptp(points, axis=0).argmax()]), 2
    ):
        nearest_indices[half] = _find_nearest_indices(
            points[half], place_vectors, candidates
        )
    return nearest_indices
