"""Geospatial expressions using a spherical Earth model.

Spatial searches use unit vectors. Chord length ranks pairs in the same order as great-circle distance, and
the poles and the antimeridian need no special handling.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from maisonry.functions.columns import ColumnOrName, as_column
from maisonry.schemas import POINT

EARTH_RADIUS_KM = 6371.0
WGS84_SRID = 4326


def make_point(longitude: ColumnOrName, latitude: ColumnOrName) -> Column:
    """Build a ``(lon, lat, srid)`` point, or null if either coordinate is null."""
    lon = as_column(longitude)
    lat = as_column(latitude)
    return F.when(
        lon.isNotNull() & lat.isNotNull(), F.struct(lon, lat, F.lit(WGS84_SRID))
    ).cast(POINT)


def has_valid_coordinates() -> Column:
    """Check whether the ``latitude`` and ``longitude`` columns are within their valid ranges."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def unit_vector(axes: Sequence[str]) -> dict[str, Column]:
    """Convert ``latitude`` and ``longitude`` to Cartesian coordinates on the unit sphere, keyed by ``axes``."""
    lat, lon = (
        F.radians(F.col(name).cast("double")) for name in ("latitude", "longitude")
    )
    return dict(
        zip(
            axes,
            (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)),
            strict=True,
        )
    )


def chord_length(start: Sequence[ColumnOrName], end: Sequence[ColumnOrName]) -> Column:
    """Return the Euclidean distance between two 3D vectors."""
    dx, dy, dz = (as_column(a) - as_column(b) for a, b in zip(start, end, strict=True))
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def chord_to_km(length: ColumnOrName) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance in kilometres."""
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(as_column(length) / 2, F.lit(1.0)))


def km_to_chord(distance_km: float) -> float:
    """Convert a great-circle distance in kilometres to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
