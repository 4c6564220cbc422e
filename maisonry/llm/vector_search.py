"""Approximate nearest neighbour search by inner product, using multi-probe p-stable LSH.

Vectors are first augmented to lie on a unit sphere, where maximising the inner product minimises the distance
(Neyshabur and Srebro, 2015). Each hash quantises a Gaussian projection into slots (Datar et al., 2004), and a table's
bucket combines several slots. A query probes its own bucket and then those across the nearest slot boundaries, ordered
by estimated success probability (Lv et al., "Multi-probe LSH", 2007). Candidates from all tables are merged and ranked
by their exact inner product.

To handle skew, buckets are counted, concatenated and split into equal-sized partitions called *cells*, so a large
bucket spans several. An indexed vector is shuffled to one cell per table, regardless of the number of queries, and a
query only to the cells of the buckets it probes. A task holds one cell's rows in memory, streams that cell's queries,
and emits only the top rows for each.

Cells are searched in rounds called *waves*, each several times larger than all earlier ones combined. A query carries
its current k-th best score as a pruning threshold, so a wave emits only a small multiple of ``k`` rows for it, however
many cells it probes. Pruning does not affect the results.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maisonry.llm.batches import lengths_to_offsets, concat_ranges, run_start_mask
from maisonry.operators.frames import task_count, top_k, union_all
from maisonry.session import materialize

CELL_VALUES = 1 << 19

_ROUTED_AT_ONCE, _SENT_AT_ONCE = 512, 4096
_WAVE_GROWTH = 8
_BUCKET_BITS = 18
_MAX_PROBES = 256
_HASH_COUNTS = (1, 2, 4, 6, 8, 10, 12, 14, 16)
# Slot width, as a multiple of the 90th-percentile distance between a query and its true neighbours.
_SLOT_WIDTH = 2.5
_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_ROUTED_SCHEMA = (
    "cell int, vec_id long, vector array<double>, floor double, buckets array<int>"
)


@dataclass(frozen=True)
class HashTables:
    """LSH hash functions and probing sequence. Their size is independent of the row count."""

    radius: float
    projections: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    probes: np.ndarray
    sample_recall: float = 1.0

    @classmethod
    def draw(
        cls,
        dimension: int,
        radius: float,
        width: float,
        tables: int,
        hashes: int,
        seed: int,
    ) -> "HashTables":
        rng = np.random.default_rng([seed, hashes])
        projections = rng.standard_normal((dimension + 1, tables, hashes)) / width
        multipliers = rng.integers(0, 1 << _BUCKET_BITS, (tables, hashes)) | 1
        return cls(
            radius,
            projections,
            rng.random((tables, hashes)),
            multipliers,
            probing_sequence(hashes),
        )

    @classmethod
    def single_bucket(cls, dimension: int, radius: float) -> "HashTables":
        """Create a single table with no hash functions, so that every row is a candidate."""
        return cls(
            radius,
            np.zeros((dimension + 1, 1, 0)),
            np.zeros((1, 0)),
            np.zeros((1, 0), int),
            np.zeros((1, 0)),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each indexed vector in each table. Bucket ids are unique across tables."""
        slots = np.floor(self._positions(_augment_rows(vectors, self.radius))).astype(
            np.int64
        )
        return (slots * self.multipliers).sum(axis=2) % (
            1 << _BUCKET_BITS
        ) + self._first_buckets()

    def probed_buckets(self, queries: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each query and table, most promising first."""
        slots, fractions = np.divmod(self._positions(_augment_queries(queries)), 1)
        base_hash = (slots.astype(np.int64) * self.multipliers).sum(
            axis=2, keepdims=True
        )
        nearest_first = np.argsort(np.minimum(fractions, 1 - fractions), axis=2)
        steps = np.take_along_axis(
            np.where(fractions < 0.5, -1.0, 1.0) * self.multipliers,
            nearest_first,
            axis=2,
        )
        return (base_hash + (steps @ self.probes.T).astype(np.int64)) % (
            1 << _BUCKET_BITS
        ) + self._first_buckets()[:, None]

    def _first_buckets(self) -> np.ndarray:
        return np.arange(len(self.shifts)) << _BUCKET_BITS

    def _positions(self, augmented: np.ndarray) -> np.ndarray:
        return np.tensordot(augmented, self.projections, 1) + self.shifts


def probing_sequence(hashes: int, count: int = _MAX_PROBES) -> np.ndarray:
    """Return the first ``count`` perturbation vectors, ordered by expected squared distance to the boundaries crossed.

    Column ``j`` is the hash whose boundary is ``j``-th nearest to the query. An entry of 1 crosses that boundary,
    and -1 the opposite one.
    """
    rank = np.arange(1, hashes + 1)
    near_costs = rank * (rank + 1) / (4 * (hashes + 1) * (hashes + 2))
    costs = np.concatenate(
        [near_costs, (1 - rank / (hashes + 1) + near_costs)[::-1]]
    ).tolist()
    perturbations = np.concatenate([np.eye(hashes), -np.eye(hashes)[::-1]])
    probes = [np.zeros(hashes)]
    heap = [(costs[0], (0,))]
    while heap and len(probes) < count:
        _, crossed = heapq.heappop(heap)
        if np.count_nonzero(probe := perturbations[list(crossed)].sum(axis=0)) == len(
            crossed
        ):
            probes.append(probe)
        if (next_boundary := crossed[-1] + 1) < 2 * hashes:
            for successor in (
                (*crossed[:-1], next_boundary),
                (*crossed, next_boundary),
            ):
                heapq.heappush(
                    heap, (sum(costs[boundary] for boundary in successor), successor)
                )
    return np.array(probes)


@dataclass(frozen=True)
class _Cells:
    """Bucket-to-cell partitioning: the sorted non-empty buckets (at most 2**18 per table) and their start offsets.

    ``room`` is the capacity of a cell. A wave covers every ``stride``-th cell, excluding those of earlier waves.
    """

    tables: HashTables
    buckets: np.ndarray
    offsets: np.ndarray
    room: int
    stride: int = 1

    @property
    def is_first_wave(self) -> bool:
        return self.stride * _WAVE_GROWTH * self.room >= self.offsets[-1]

    def waves(self) -> list["_Cells"]:
        return [
            *(
                []
                if self.is_first_wave
                else replace(self, stride=self.stride * _WAVE_GROWTH).waves()
            ),
            self,
        ]

    def are_due(self, cells: np.ndarray) -> np.ndarray:
        return (cells % self.stride == 0) & (
            self.is_first_wave | (cells % (self.stride * _WAVE_GROWTH) > 0)
        )

    def of_rows(self, vectors: np.ndarray, salts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the row index, cell and bucket of each entry. A row's salt sets its position within the bucket."""
        buckets = self.tables.buckets(vectors)
        idx = np.minimum(np.searchsorted(self.buckets, buckets), len(self.buckets) - 1)
        positions = self.offsets[idx] + salts[:, None] % (
            self.offsets[idx + 1] - self.offsets[idx]
        )
        return (
            np.indices(buckets.shape)[0].ravel(),
            positions.ravel() // self.room,
            buckets.ravel(),
        )

    def of_queries(self, vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the query index, cell and bucket of each probe, skipping empty buckets."""
        probed = self.tables.probed_buckets(vectors).reshape(len(vectors), -1)
        idx = np.minimum(np.searchsorted(self.buckets, probed), len(self.buckets) - 1)
        non_empty = np.nonzero(self.buckets[idx] == probed)
        first = self.offsets[idx[non_empty]] // self.room
        last = (self.offsets[idx[non_empty] + 1] - 1) // self.room
        spans = last - first + 1
        return (
            np.repeat(non_empty[0], spans),
            concat_ranges(first, spans),
            np.repeat(probed[non_empty], spans),
        )


class VectorIndex:
    """A search index over a table of ``vec_id`` and ``embedding``; other columns are ignored.

    Rows and queries are dropped if their id is null, or if their vector is null, empty, all zeros, or has a null or
    non-finite component. Shorter vectors are zero-padded. For duplicate ids, the highest-scoring row is used. Searching
    a table that is empty or has no valid rows returns no rows.
    """

    def __init__(self, df: DataFrame, cell_values: int = CELL_VALUES):
        self.rows = materialize(_filter_valid_vectors(df))
        norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
        self.count, dimension, radius = self.rows.agg(
            F.count("*"), F.max(F.size("vector")), F.max(norm)
        ).first()
        self.dimension = dimension or 1
        self.radius = radius or 1.0
        self.cell_rows = max(cell_values // self.dimension, 1)

    def search(self, queries: DataFrame, k: int, tables: HashTables) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

        ``queries`` has the same columns as the indexed table. A query never matches its own id, and ties go to the
        smaller ``vec_id``. A query whose buckets hold fewer than ``k`` rows falls back to exact search.
        """
        queries = _filter_valid_vectors(queries)
        results = self._ranked(queries, k, tables)
        complete_ids = results.filter(F.col("rank") == k).select("query_id")
        fallback_queries = materialize(
            queries.join(
                complete_ids, F.col("vec_id") == F.col("query_id"), "left_anti"
            )
        )
        if fallback_queries.isEmpty():
            return results
        return results.join(complete_ids, "query_id", "left_semi").unionByName(
            self._ranked(fallback_queries, k, None)
        )

    def search_exactly(self, queries: DataFrame, k: int) -> DataFrame:
        """Run the brute-force search that :meth:`search` approximates, routing each query to every cell."""
        return self._ranked(_filter_valid_vectors(queries), k, None)

    def tune(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        sample_size: int = 128,
        tables: int = 4,
        seed: int = 0,
    ) -> HashTables:
        """Find the cheapest hash count and probing depth that reach the target ``recall`` on a sample of queries.

        At most ``sample_size`` queries are sampled by hash. Their ground truth is computed over all rows.
        """
        sampled = materialize(
            _filter_valid_vectors(queries)
            .orderBy(F.xxhash64("vec_id"))
            .limit(sample_size)
        )
        ground_truth = F.broadcast(
            self._ranked(sampled, k, None).join(
                sampled.toDF("query_id", "query"), "query_id"
            )
        )
        pairs = (
            self.rows.join(ground_truth, "vec_id")
            .dropDuplicates(["query_id", "rank"])
            .toArrow()
        )
        pairs = pairs.sort_by([("query_id", "ascending"), ("rank", "ascending")])
        if not len(pairs):
            return HashTables.draw(
                self.dimension, self.radius, _SLOT_WIDTH, tables, 1, seed
            )
        query_vectors, neighbours = (
            _to_matrix(pairs[name], self.dimension) for name in ("query", "vector")
        )
        distances = np.linalg.norm(
            _augment_queries(query_vectors) - _augment_rows(neighbours, self.radius),
            axis=1,
        )
        width = _SLOT_WIDTH * max(np.quantile(distances, 0.9), 1e-3)
        _, first_idx, query_idx = np.unique(
            pairs["query_id"].to_numpy(), return_index=True, return_inverse=True
        )
        negatives = np.random.default_rng(seed).permutation(neighbours)

        def evaluate_hash_count(hashes: int) -> tuple[float, float, HashTables]:
            candidate = HashTables.draw(
                self.dimension, self.radius, width, tables, hashes, seed
            )
            probed = candidate.probed_buckets(query_vectors[first_idx]).astype(
                np.int32
            )[query_idx]
            hits = (
                (probed == candidate.buckets(vectors)[:, :, None]).any(axis=1)
                for vectors in (neighbours, negatives)
            )
            recalls, false_positive_rates = (
                np.logical_or.accumulate(hit, axis=1).mean(axis=0) for hit in hits
            )
            last_probe = min(np.searchsorted(recalls, recall), len(recalls) - 1)
            cost = tables * (last_probe + 1) + false_positive_rates[
                last_probe
            ] * self.count * (1 + self.dimension / 16)
            tuned = replace(
                candidate,
                probes=candidate.probes[: last_probe + 1],
                sample_recall=float(recalls[last_probe]),
            )
            return max(recall - recalls[last_probe], 0), cost, tuned

        return min(
            map(evaluate_hash_count, _HASH_COUNTS), key=lambda result: result[:2]
        )[2]

    def _cells(self, tables: HashTables) -> _Cells:
        dimension = self.dimension

        def count_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bucket_counts = np.unique(
                    tables.buckets(_to_matrix(batch["vector"], dimension)),
                    return_counts=True,
                )
                yield pa.record_batch(list(bucket_counts), ["bucket", "size"])

        counts = (
            self.rows.mapInArrow(count_buckets, "bucket long, size long")
            .groupBy("bucket")
            .sum("size")
        )
        buckets, sizes = map(np.array, counts.toArrow().sort_by("bucket").columns)
        return _Cells(tables, buckets, lengths_to_offsets(sizes), self.cell_rows)

    def _routed(self, queries: DataFrame, wave: _Cells) -> DataFrame:
        """Build a wave's shuffle input: each indexed row and query per ``cell``, with its ``buckets`` in that cell."""
        dimension = self.dimension

        def route(df: DataFrame, is_query: bool) -> DataFrame:
            threshold = F.coalesce(
                *({"floor"} & set(df.columns)), F.lit(-np.inf)
            ).alias("floor")
            salted = df.select(
                "vec_id",
                "vector",
                threshold,
                F.xxhash64("vec_id", "vector").alias("draw"),
            )
            entries = salted.mapInArrow(
                lambda batches: _route_to_cells(batches, wave, dimension, is_query),
                _ROUTED_SCHEMA,
            )
            return entries.withColumn("is_query", F.lit(is_query))

        return route(self.rows, False).union(
            route(queries.filter(F.lit(self.count > 0)), True)
        )

    def _ranked(
        self, queries: DataFrame, k: int, tables: HashTables | None
    ) -> DataFrame:
        """Search the cells wave by wave, merging the candidates from all tables into a running top ``k``."""
        dimension = self.dimension
        wave_queries = queries
        best = []
        for wave in self._cells(
            tables or HashTables.single_bucket(dimension, self.radius)
        ).waves():
            routed = self._routed(wave_queries, wave)
            partitioned = routed.repartitionById(
                task_count(routed), F.expr(f"CAST(cell DIV {wave.stride} AS int)")
            )
            sorted_df = partitioned.sortWithinPartitions("cell", "is_query", "vec_id")
            matches = sorted_df.mapInArrow(
                lambda batches: _search_cells(batches, dimension, k), _MATCHES_SCHEMA
            )
            deduplicated = (
                union_all([matches, *best])
                .groupBy("query_id", "vec_id")
                .agg(F.max("score").alias("score"))
            )
            best = [
                materialize(
                    top_k(
                        deduplicated,
                        ["query_id"],
                        [F.desc("score"), "vec_id"],
                        k,
                        "rank",
                    )
                )
            ]
            thresholds = (
                best[0]
                .filter(F.col("rank") == k)
                .selectExpr("query_id AS vec_id", "score AS floor")
            )
            wave_queries = queries.join(thresholds, "vec_id", "left")
        return best[0].select("query_id", "rank", "vec_id", "score")


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` results present in ``approximate``, or 1 if ``exact`` is empty."""
    hits = exact.join(
        approximate.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(1.0))).first()[
        0
    ]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    return vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    ).distinct()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating them to ``dimension``.

    Truncation is safe because the extra components would only multiply the zero padding of the indexed vectors.
    """
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    clipped_lengths = np.minimum(lengths, dimension)
    matrix = np.zeros((len(vectors), dimension))
    matrix[
        np.arange(dimension) < clipped_lengths[:, None]
    ] = vectors.flatten().to_numpy()[
        concat_ranges(lengths_to_offsets(lengths)[:-1], clipped_lengths)
    ]
    return matrix


def _augment_rows(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _augment_queries(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.column_stack(
        [vectors / np.where(norms > 0, norms, 1), np.zeros(len(vectors))]
    )


def _route_to_cells(
    batches: Iterator[pa.RecordBatch], cells: _Cells, dimension: int, is_query: bool
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(offset, _ROUTED_AT_ONCE)
        for batch in batches
        for offset in range(0, len(batch), _ROUTED_AT_ONCE)
    )
    for chunk in chunks:
        vectors = _to_matrix(chunk["vector"], dimension)
        row, cell, bucket = (
            cells.of_queries(vectors)
            if is_query
            else cells.of_rows(vectors, chunk["draw"].to_numpy())
        )
        in_wave = np.flatnonzero(cells.are_due(cell))
        order = in_wave[np.lexsort((cell[in_wave], row[in_wave]))]
        row = row[order]
        cell = cell[order].astype(np.int32)
        bucket = bucket[order].astype(np.int32)
        run_starts = np.flatnonzero(run_start_mask(row) | run_start_mask(cell))
        buckets = pa.ListArray.from_arrays(np.append(run_starts, len(row)), bucket)
        for offset in range(0, len(run_starts), _SENT_AT_ONCE):
            indices = run_starts[offset : offset + _SENT_AT_ONCE]
            replicated = (
                chunk.drop_columns(["draw"])
                .take(row[indices])
                .add_column(0, "cell", pa.array(cell[indices]))
            )
            yield replicated.append_column(
                "buckets", buckets.slice(offset, len(indices))
            )


def _search_cells(
    batches: Iterator[pa.RecordBatch], dimension: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` matches per query and cell. Expects each cell's rows, sorted by id, before its queries."""

    def iter_runs() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = run_start_mask(batch["cell"].to_numpy()) | run_start_mask(
                np.asarray(batch["is_query"])
            )
            yield from (
                batch[low:high]
                for low, high in pairwise([*np.flatnonzero(starts), len(batch)])
            )

    for _, cell_runs in groupby(iter_runs(), lambda run: run["cell"][0]):
        cell = None
        for is_query, runs in groupby(
            cell_runs, lambda run: run["is_query"][0].as_py()
        ):
            if not is_query:
                cell = _Cell(pa.Table.from_batches(list(runs)), dimension)
            elif cell:
                yield from (cell.best(queries, k) for queries in runs)


class _Cell:
    """The indexed rows of one cell, sorted by id."""

    def __init__(self, rows: pa.Table, dimension: int):
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = _to_matrix(rows["vector"], dimension)
        bucket_lists = rows["buckets"].combine_chunks()
        order = np.argsort(buckets := bucket_lists.flatten().to_numpy())
        self.buckets = buckets[order]
        self.by_bucket = bucket_lists.value_parent_indices().to_numpy()[order]
        self.most_copies = np.unique(self.ids, return_counts=True)[1].max()

    def best(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return each query's top ``k`` ids from its probed buckets in this cell, scoring at least its ``floor``."""
        results = []
        candidate_limit = k * self.most_copies
        query_ids = queries["vec_id"].to_numpy()
        thresholds = queries["floor"].to_numpy()
        vectors = _to_matrix(queries["vector"], self.vectors.shape[1])
        for query_id, threshold, query, probed in zip(
            query_ids, thresholds, vectors, queries["buckets"]
        ):
            low, high = (
                np.searchsorted(self.buckets, probed.values.to_numpy(), side)
                for side in ("left", "right")
            )
            is_candidate = np.zeros(len(self.ids), bool)
            is_candidate[self.by_bucket[concat_ranges(low, high - low)]] = True
            candidates = np.flatnonzero(is_candidate & (self.ids != query_id))
            # Unlike a matrix product, einsum sums every row in the same order, so identical vectors tie exactly.
            scores = np.einsum("ij,j->i", self.vectors.take(candidates, axis=0), query)
            if np.count_nonzero(keep_mask := scores >= threshold) > candidate_limit:
                keep_mask = (
                    scores >= np.partition(scores, -candidate_limit)[-candidate_limit]
                )
            candidates = candidates[keep_mask]
            scores = scores[keep_mask]
            order = np.argsort(-scores, kind="stable")
            top_idx = order[
                np.sort(np.unique(self.ids[candidates[order]], return_index=True)[1])[
                    :k
                ]
            ]
            results.append(
                (
                    np.full(len(top_idx), query_id),
                    self.ids[candidates[top_idx]],
                    scores[top_idx],
                )
            )
        return pa.record_batch(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )
