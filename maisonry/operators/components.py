"""Connected components by randomised contraction.

The method is from Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration merges every node with its minimum-hash neighbour, which removes a constant fraction of the nodes
regardless of the graph's diameter.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maisonry.operators.frames import Counted, null_safe_join


def connected_components(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Label each connected ``node`` with its ``component``, identified by an arbitrary member node.

    ``edges`` has the endpoint columns ``a`` and ``b``, and ``keys`` partitions it into independent graphs. Graphs are
    contracted until no edges remain, and the labels are then propagated back through the iterations.
    """
    remaining_edges = Counted.of(_simplify(edges, keys))
    mappings = []
    while remaining_edges.count or not mappings:
        mappings.append(
            Counted.of(
                _min_hash_neighbours(remaining_edges.rows, keys, seed=len(mappings))
            )
        )
        mapping = mappings[-1].as_lookup()
        contracted = _relabel(
            _relabel(remaining_edges.rows, "a", mapping, keys), "b", mapping, keys
        )
        remaining_edges = Counted.of(_simplify(contracted, keys))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = Counted.of(
            _relabel(mapping.rows, "component", labels.as_lookup(), keys)
        )
    return labels.rows


def _simplify(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*keys, *endpoints).distinct()


def _min_hash_neighbours(edges: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Map each node to the node with the minimum hash among itself and its neighbours."""
    hashed_endpoints = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in "ab"
    )
    candidates = edges.select(
        *keys,
        F.least(*hashed_endpoints).alias("offer"),
        F.explode(F.array("a", "b")).alias("node")
    )
    return candidates.groupBy(*keys, "node").agg(
        F.min("offer")["node"].alias("component")
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(
        *keys, F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled = null_safe_join(df, lookup, [*keys, column], "left")
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")
