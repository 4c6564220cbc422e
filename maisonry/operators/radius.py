"""A distance join on the sphere, implemented as an equi-join on grid cells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maisonry.functions.geo import (
    chord_length,
    chord_to_km,
    has_valid_coordinates,
    km_to_chord,
    unit_vector,
)

_POINT = ("_point_x", "_point_y", "_point_z")
_SITE = ("_site_x", "_site_y", "_site_z")
_CELL = ("_cell_x", "_cell_y", "_cell_z")
# Cells are at least a few metres wide, so that a zero radius still produces a valid grid.
_MIN_CELL_SIZE = 1e-6


def radius_join(
    points: DataFrame, sites: DataFrame, radius_km: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each point to every site with the same ``keys`` within ``radius_km``, and add ``distance_km``.

    Both inputs must have ``latitude`` and ``longitude``, which are dropped from the result; rows with invalid
    coordinates never match. Each site is replicated to the roughly eight cells its radius overlaps, so ``sites``
    should be the smaller input. Each point is assigned to one cell and compared only with nearby sites.
    """
    if radius_km < 0:
        raise ValueError(f"radius_km must not be negative, got {radius_km}")
    max_chord = km_to_chord(radius_km)
    cell_size = max(2 * max_chord, _MIN_CELL_SIZE)

    points = _with_unit_vectors(points, _POINT).withColumns(
        {
            cell_col: F.floor(F.col(axis) / cell_size)
            for cell_col, axis in zip(_CELL, _POINT)
        }
    )
    sites = _with_unit_vectors(sites, _SITE)
    for cell_col, axis in zip(_CELL, _SITE):
        cell_range = F.sequence(
            F.floor((F.col(axis) - max_chord) / cell_size),
            F.floor((F.col(axis) + max_chord) / cell_size),
        )
        sites = sites.withColumn(cell_col, F.explode(cell_range))

    chord = chord_length(_POINT, _SITE)
    pairs = points.join(sites, [*keys, *_CELL]).filter(chord <= max_chord)
    return pairs.withColumn("distance_km", chord_to_km(chord)).drop(
        *_POINT, *_SITE, *_CELL
    )


def _with_unit_vectors(df: DataFrame, axes: Sequence[str]) -> DataFrame:
    return (
        df.filter(has_valid_coordinates())
        .withColumns(unit_vector(axes))
        .drop("latitude", "longitude")
    )
