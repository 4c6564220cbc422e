"""An exact k-nearest-neighbour join on the sphere, with no distance limit.

Pruning relies on the triangle inequality: if points lie within ``r`` of a centre, and the centre has ``k`` sites
within ``d``, then the ``k`` nearest sites of each of those points lie within ``d + 2r`` of the centre. A large set
of points can therefore be partitioned into cells that each need only nearby sites. Spark splits blocks until each
fits in a task, and the task keeps splitting until a brute-force comparison is cheap.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from maisonry.functions.geo import (
    EARTH_RADIUS_KM,
    chord_length,
    has_valid_coordinates,
    unit_vector,
)
from maisonry.operators.frames import (
    Counted,
    broadcast_if_small,
    with_columns_no_inline,
    null_safe_join,
    top_k,
    union_all,
)
from maisonry.session import materialize

MAX_BLOCK_ROWS = 250_000

_POSITION = ("latitude", "longitude")
_AXES = ("_x", "_y", "_z")
_CUTS_PER_SIDE = 4
_ROWS_PER_BUCKET = 50_000
_BATCHES_PER_SEARCH = 16
_MAX_COMPARISONS = 16_384
# Added to every search radius so that floating-point error cannot exclude a site exactly on the boundary.
_DISTANCE_TOLERANCE = 1e-12


def nearest_sites(
    points: DataFrame,
    sites: DataFrame | Mapping[str, Column],
    k: int,
    keys: Sequence[str] = (),
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Find the ``k`` nearest sites with the same ``keys`` for each point, or all of them if there are fewer.

    Both inputs must have ``latitude`` and ``longitude``. The result adds two arrays sorted nearest first: ``sites``,
    holding the sites' remaining columns, and ``distances_km``. Ties are broken by the first of those remaining
    columns, ascending. Points with invalid coordinates or no matching site are dropped.

    For a self-join, pass ``sites`` as a mapping from key name to the value a row has when used as a site, listing
    only the keys that differ. Both sides are then read in a single scan.

    Without keys, up to ``max_block_rows`` sites are broadcast and the points are not shuffled. With keys, a
    block of up to that many points and sites is shuffled once, with all its columns.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    points = _filter_located(points)
    if isinstance(sites, DataFrame):
        sites = _as_sites(_filter_located(sites), keys)
        combined = union_all([points, sites])
    else:
        combined, sites = _as_points_and_sites(points, keys, sites), _as_sites(
            points.withColumns(dict(sites)), keys
        )
    if not keys:
        if sites.count() <= max_block_rows:
            return _search_broadcast(points, sites, k)
        return _search_distinct_positions(points, sites, k, keys, max_block_rows)

    block_sizes = _compute_block_stats(combined, keys).select(*keys, "_rows")
    oversized, regular_row_count = _find_oversized_blocks(
        block_sizes, F.col("_rows") > max_block_rows
    )
    if not oversized.count:
        return _search_buckets(combined, k, keys, regular_row_count)
    regular_rows = null_safe_join(combined, oversized.as_lookup(), keys, "left_anti")
    points, sites = (
        null_safe_join(side, oversized.as_lookup(), keys, "left_semi")
        for side in (points, sites)
    )
    oversized_matches = _search_distinct_positions(
        points, sites, k, keys, max_block_rows
    )
    return union_all(
        [_search_buckets(regular_rows, k, keys, regular_row_count), oversized_matches]
    )


def _filter_located(df: DataFrame) -> DataFrame:
    return df.filter(has_valid_coordinates()).withColumns(
        {name: F.col(name).cast("double") for name in _POSITION}
    )


def _site_attributes(sites: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(
        *(name for name in sites.columns if name not in (*keys, *_POSITION))
    )


def _as_sites(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys, *_POSITION, _site_attributes(df, keys).alias("_site"))


def _as_points_and_sites(
    points: DataFrame, keys: Sequence[str], site_keys: Mapping[str, Column]
) -> DataFrame:
    """Emit each row twice: once as a point, and once as a site with ``site_keys`` applied."""
    is_site = F.col("_is_site")
    columns = {
        name: F.when(~is_site, F.col(name))
        for name in points.columns
        if name not in (*keys, *_POSITION)
    }
    columns |= {
        key: F.when(is_site, value).otherwise(F.col(key))
        for key, value in site_keys.items()
    }
    exploded = points.withColumn("_is_site", F.explode(F.lit([False, True])))
    return exploded.withColumns(
        columns | {"_site": F.when(is_site, _site_attributes(points, keys))}
    ).drop("_is_site")


def _search_broadcast(points: DataFrame, sites: DataFrame, k: int) -> DataFrame:
    broadcast_sites = points.sparkSession.sparkContext.broadcast(sites.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_SEARCH):
            yield from _match_nearest_sites(
                pa.Table.from_batches(chunk), broadcast_sites.value, k
            ).to_batches()

    return points.mapInArrow(search_partition, _result_schema(points, sites))


def _search_distinct_positions(
    points: DataFrame,
    sites: DataFrame,
    k: int,
    keys: Sequence[str],
    max_block_rows: int,
) -> DataFrame:
    """Search oversized blocks once per distinct point position, keeping only the first k sites at each position."""
    position_keys = [*keys, *_POSITION]
    combined = union_all(
        [
            points.select(*position_keys).distinct(),
            top_k(sites, position_keys, ["_site"], k, "_rank").drop("_rank"),
        ]
    )
    return null_safe_join(
        points, _search_blocks(combined, k, keys, max_block_rows), position_keys
    )


def _search_blocks(
    df: DataFrame, k: int, keys: Sequence[str], max_block_rows: int
) -> DataFrame:
    """Split oversized blocks until none remain, then search each block. Rows with a null ``_site`` are points."""
    block_keys = [*keys, "_cell"]
    df = materialize(df.withColumn("_cell", F.lit("")))
    finished_dfs = []
    total_rows = 0
    while True:
        # A block that has been split down to a single point holds only that point's nearest sites.
        is_oversized = (F.col("_rows") > max_block_rows) & (
            F.col("_points") > 1 if finished_dfs else F.lit(True)
        )
        oversized, regular_row_count = _find_oversized_blocks(
            _compute_block_stats(df, block_keys), is_oversized
        )
        total_rows += regular_row_count
        if not oversized.count:
            return _search_buckets(
                union_all([*finished_dfs, df]), k, block_keys, total_rows
            ).drop("_cell")
        finished_dfs.append(
            null_safe_join(df, oversized.as_lookup(), block_keys, "left_anti")
        )
        df = materialize(_split_blocks(df, oversized.as_lookup(), block_keys, k))


def _search_buckets(
    df: DataFrame, k: int, block_keys: Sequence[str], row_count: int
) -> DataFrame:
    """Search blocks that each fit in a task; ``row_count`` is the total across all blocks."""

    def search_bucket(bucket: pa.Table) -> pa.Table:
        is_site = pc.is_valid(bucket["_site"])
        return _match_nearest_sites(
            bucket.filter(pc.invert(is_site)).drop_columns("_site"),
            bucket.filter(is_site),
            k,
            block_keys,
        )

    # Hash many small blocks into each bucket to avoid one Python UDF call per block.
    num_buckets = row_count // _ROWS_PER_BUCKET + 1
    df = df.withColumn(
        "_bucket", F.pmod(F.xxhash64(*block_keys), F.lit(num_buckets)).cast("int")
    )
    # Co-located sites cannot be pruned by distance, so keep only the first k. A unique ID keeps every point.
    point_id = F.when(F.isnull("_site"), F.monotonically_increasing_id())
    partitioned = df.repartitionById(num_buckets, "_bucket").withColumn(
        "_point", point_id
    )
    pruned = top_k(
        partitioned,
        ["_bucket", *block_keys, *_POSITION, "_point"],
        ["_site"],
        k,
        "_rank",
    ).select(*df.columns)
    return (
        pruned.groupBy("_bucket")
        .applyInArrow(search_bucket, _result_schema(df.drop("_site"), df))
        .drop("_bucket")
    )


def _find_oversized_blocks(
    block_stats: DataFrame, is_oversized: Column
) -> tuple[Counted, int]:
    """Return the oversized blocks and the total row count of the remaining blocks."""
    observation = Observation()
    block_stats = block_stats.observe(
        observation, F.sum(F.when(~is_oversized, F.col("_rows"))).alias("rows")
    )
    return Counted.of(block_stats.filter(is_oversized)), observation.get["rows"] or 0


def _compute_block_stats(df: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    """Compute each block's row and point counts and the bounding box of its points."""
    is_point = F.isnull("_site")
    return df.groupBy(*block_keys).agg(
        F.count("*").alias("_rows"),
        F.count_if(is_point).alias("_points"),
        *(
            F.min(F.when(is_point, F.col(name))).alias(f"_min_{name}")
            for name in _POSITION
        ),
        *(
            F.max(F.when(is_point, F.col(name))).alias(f"_max_{name}")
            for name in _POSITION
        ),
    )


def _split_blocks(
    df: DataFrame, oversized: DataFrame, block_keys: Sequence[str], k: int
) -> DataFrame:
    """Split the points of oversized blocks into grid cells and replicate each site to the cells that may need it."""
    grid_indices = (
        F.width_bucket(name, f"_min_{name}", f"_max_{name}", _CUTS_PER_SIDE)
        for name in _POSITION
    )
    points = (
        null_safe_join(df.filter(F.isnull("_site")), oversized, block_keys)
        .filter(F.col("_points") < F.col("_rows"))
        .withColumn(
            "_part",
            F.concat_ws(
                "", *(F.least(index, F.lit(_CUTS_PER_SIDE)) for index in grid_indices)
            ),
        )
    )
    centre_cols = [f"_centre{axis}" for axis in _AXES]
    cells = broadcast_if_small(
        points.withColumns(unit_vector(_AXES))
        .groupBy(*block_keys, "_part")
        .agg(
            chord_length(
                [F.min(axis) for axis in _AXES], [F.max(axis) for axis in _AXES]
            ).alias("_diameter"),
            *(
                ((F.min(axis) + F.max(axis)) / 2).alias(name)
                for axis, name in zip(_AXES, centre_cols)
            ),
        )
    )
    sites = null_safe_join(
        df.filter(F.isnotnull("_site")), oversized, block_keys, "left_semi"
    )
    sites = with_columns_no_inline(
        sites,
        {
            **unit_vector(_AXES),
            "_lot": F.pmod(F.xxhash64("_site", *_POSITION), F.lit(k)),
        },
    )
    centre_distance = chord_length(_AXES, centre_cols)

    # Taking the nearest site in each of k hash groups gives an upper bound on the k-th distance without a sort.
    bounds = (
        null_safe_join(sites, cells, block_keys)
        .groupBy(*block_keys, "_part", "_lot")
        .agg(F.min(centre_distance).alias("_gap"))
        .groupBy(*block_keys, "_part")
        .agg(
            F.when(F.count("*") == k, F.max("_gap")).otherwise(math.inf).alias("_bound")
        )
    )
    site_cell_pairs = null_safe_join(
        sites,
        broadcast_if_small(null_safe_join(bounds, cells, [*block_keys, "_part"])),
        block_keys,
    )
    candidates = site_cell_pairs.filter(
        centre_distance <= F.col("_bound") + F.col("_diameter") + _DISTANCE_TOLERANCE
    )
    return (
        union_all([points, candidates])
        .withColumn("_cell", F.concat("_cell", "_part"))
        .select(*df.columns)
    )


def _result_schema(points: DataFrame, sites: DataFrame) -> StructType:
    schema = StructType(list(points.schema)).add(
        "sites", ArrayType(sites.schema["_site"].dataType)
    )
    return schema.add("distances_km", ArrayType(DoubleType()))


def _match_nearest_sites(
    points: pa.Table, sites: pa.Table, k: int, block_keys: Sequence[str] = ()
) -> pa.Table:
    """Add ``sites`` and ``distances_km`` to the points, dropping those with no site in their block. Runs on executors."""
    sites = sites.take(pc.sort_indices(pc.struct_field(sites["_site"], 0)))
    points_by_block = _rows_by_block(points, block_keys)
    sites_by_block = _rows_by_block(sites, block_keys)
    pending = [
        (point_idx, sites_by_block[key])
        for key, point_idx in points_by_block.items()
        if key in sites_by_block
    ]
    neighbour_idx, chords = _select_k_nearest(
        _to_unit_vectors(points), _to_unit_vectors(sites), pending, k
    )

    is_matched = neighbour_idx >= 0
    offsets = pa.array(np.r_[0, is_matched.sum(axis=1).cumsum()], pa.int32())
    output_cols = {
        "sites": sites["_site"].take(neighbour_idx[is_matched]).combine_chunks(),
        "distances_km": 2
        * EARTH_RADIUS_KM
        * np.arcsin(np.minimum(chords[is_matched] / 2, 1)),
    }
    for name, values in output_cols.items():
        points = points.append_column(name, pa.ListArray.from_arrays(offsets, values))
    return points.filter(is_matched[:, 0])


def _select_k_nearest(
    points: np.ndarray,
    sites: np.ndarray,
    pending: list[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices (-1 for none) and chord lengths of each point's k nearest sites.

    ``pending`` is a stack of (point indices, candidate site indices) pairs to search.
    """
    neighbour_idx = np.full((points.shape[1], k), -1)
    chords = np.zeros((points.shape[1], k))
    while pending:
        point_idx, site_idx = pending.pop()
        xyz = points.take(point_idx, axis=1)
        if len(point_idx) * len(site_idx) > _MAX_COMPARISONS and len(site_idx) > k:
            low, high = xyz.min(axis=1), xyz.max(axis=1)
            centre_dists = np.linalg.norm(
                sites.take(site_idx, axis=1) - ((low + high) / 2)[:, None], axis=0
            )
            site_idx = site_idx[
                centre_dists
                <= np.partition(centre_dists, k - 1)[k - 1]
                + math.dist(low, high)
                + _DISTANCE_TOLERANCE
            ]
            if len(point_idx) * len(site_idx) > _MAX_COMPARISONS and (
                mid := len(point_idx) // 2
            ):
                point_idx = point_idx[np.argpartition(xyz[np.argmax(high - low)], mid)]
                pending += [(point_idx[:mid], site_idx), (point_idx[mid:], site_idx)]
                continue
        squared_dists = sum(
            np.subtract.outer(a, b) ** 2
            for a, b in zip(xyz, sites.take(site_idx, axis=1))
        )
        row_idx = np.arange(len(point_idx))
        for rank in range(min(k, len(site_idx))):
            nearest = squared_dists.argmin(axis=1)
            neighbour_idx[point_idx, rank], chords[point_idx, rank] = site_idx[
                nearest
            ], np.sqrt(squared_dists[row_idx, nearest])
            squared_dists[row_idx, nearest] = np.inf
    return neighbour_idx, chords


def _to_unit_vectors(table: pa.Table) -> np.ndarray:
    lat, lon = (np.radians(table[name].to_numpy()) for name in _POSITION)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def _rows_by_block(
    table: pa.Table, block_keys: Sequence[str]
) -> dict[tuple, np.ndarray]:
    """Map each block's key values to its row indices, in ascending order."""
    row_idx = np.arange(len(table))
    if not block_keys:
        return {(): row_idx} if len(table) else {}
    indexed = table.select(block_keys).append_column("row", pa.array(row_idx))
    groups = indexed.group_by(block_keys, use_threads=False).aggregate(
        [("row", "list")]
    )
    key_values = zip(*(groups[name].to_pylist() for name in block_keys))
    return dict(zip(key_values, map(np.sort, groups["row_list"].to_numpy())))
