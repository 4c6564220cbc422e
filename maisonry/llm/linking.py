"""Cluster similar sets into connected components using only DataFrame operations, avoiding all-pairs comparison.

Each *node* represents one distinct set, and candidate nodes share a bucket. Buckets are never self-joined or truncated.
Instead, members are compared with a few *pivots*, which are then removed, until no bucket contains two components that
could still be linked. A cluster of near-duplicates is therefore resolved by its first pivots. No pair is compared twice.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maisonry.operators.components import connected_components
from maisonry.operators.frames import (
    Counted,
    broadcast_if_small,
    null_safe_join,
    top_k,
    union_all,
)
from maisonry.session import materialize

# Pivots per bucket in each iteration. For limits up to 1,000, Spark applies the top-k in each task, before the shuffle.
_FIRST_PIVOTS, _LATER_PIVOTS = 8, 1000


def assign_prefix_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Assign each node to a ``bucket`` for every element that could be the rarest one it shares with a new match.

    ``sets`` has ``node``, its distinct ``elements`` and, if some nodes are already linked, its ``component``. Elements
    that also occur in other components are sorted by ascending frequency, so the suffix starting at a match's rarest
    shared element bounds the overlap (the prefix and position filters of Xiao et al., 2008). ``reach`` is the largest
    ``size`` of a set that could still be ``percent`` similar given that suffix.
    """
    has_links = "component" in sets.columns
    exploded = sets.withColumn("element", F.explode("elements"))
    spans_components = (
        F.min("component") < F.max("component") if has_links else F.count("*") > 1
    )
    counts = (
        exploded.groupBy("element")
        .agg(F.when(spans_components, F.count("*")).alias("count"))
        .dropna(subset="count")
    )
    # There is one row per element of every set, so shuffle only the required columns. The counts also grow with the
    # corpus, hence the sort-merge join.
    shared_elements = null_safe_join(
        exploded.select("node", "element"), counts.hint("merge"), ["element"]
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "element")))["element"]
    component = F.col("component" if has_links else "node").alias("component")
    sizes = sets.select(
        "node", component, F.size("elements").cast("long").alias("size")
    )
    sorted_sets = (
        shared_elements.groupBy("node")
        .agg(rarest_first.alias("shared"))
        .join(sizes, "node")
    )

    members = sorted_sets.selectExpr(
        "*", "posexplode(shared) AS (skipped, bucket)", "size(shared) AS n_shared"
    )
    max_match_size = F.expr(
        f"(n_shared - skipped) * {100 + percent}L DIV {percent} - size"
    )
    return members.filter(f"100L * (n_shared - skipped) >= {percent} * size").select(
        "bucket",
        "node",
        "component",
        "size",
        max_match_size.alias("reach"),
        (max_match_size - F.col("size")).alias("priority"),
    )


class SimilarityLinker:
    """Incrementally links similar nodes into connected components.

    ``verify_pairs`` takes candidate pairs ``a`` and ``b`` with their combined ``size``, and returns the similar ones.
    Bucket members have the schema returned by :func:`assign_prefix_buckets`. Pivots are chosen by highest ``priority``.
    """

    def __init__(self, verify_pairs: Callable[[DataFrame], DataFrame]):
        self._confirm = verify_pairs
        self._compared: list[DataFrame] = []
        self._labels: DataFrame | None = None

    def settle(self, members: DataFrame) -> None:
        """Compare members with pivots until no bucket contains two components that could still be linked."""
        unresolved = _filter_unresolved_members(Counted.of(members).rows)
        num_pivots = _FIRST_PIVOTS
        while unresolved.count:
            unresolved = _filter_unresolved_members(
                self.labelled(self.without_pivots(unresolved.rows, num_pivots))
            )
            num_pivots = _LATER_PIVOTS

    def without_pivots(self, members: DataFrame, num_pivots: int) -> DataFrame:
        """Compare each bucket's pivots with its other members, record new links, and return the non-pivot members."""
        pivots = broadcast_if_small(
            top_k(members, ["bucket"], [F.desc("priority"), F.desc("node")], num_pivots)
        )
        pairs = _generate_candidate_pairs(members, pivots)
        if self._compared:
            pairs = pairs.join(union_all(self._compared), ["low", "high"], "left_anti")
        if (new_pairs := Counted.of(pairs)).count:
            self._compared.append(new_pairs.rows.select("low", "high"))
            if (
                links := Counted.of(
                    self._confirm(new_pairs.rows.select("a", "b", "size"))
                )
            ).count:
                self._contract(links.rows)
        return members.join(pivots, ["bucket", "node"], "left_anti")

    def labelled(self, df: DataFrame) -> DataFrame:
        """Attach each node's current ``component`` and ``priority``.

        Smaller components get higher priority, so a few outliers cannot keep a large cluster unresolved.
        """
        if self._labels is None:
            return df.withColumns(
                {"component": F.col("node"), "priority": F.lit(-1).cast("long")}
            )
        updated_cols = {
            "component": F.coalesce("component", "node"),
            "priority": -F.coalesce("n_nodes", F.lit(1)),
        }
        return (
            df.drop("component")
            .join(self._labels, "node", "left")
            .withColumns(updated_cols)
            .drop("n_nodes")
        )

    def _contract(self, links: DataFrame) -> None:
        """Merge the components connected by new links, without reprocessing earlier links."""
        if self._labels is None:
            labels = connected_components(links)
        else:
            endpoints = materialize(
                self.labelled(
                    links.selectExpr("a", "b", "explode(array(a, b)) AS node")
                )
            )
            edges = endpoints.groupBy(F.struct("a", "b")).agg(
                F.min("component").alias("a"), F.max("component").alias("b")
            )
            component_mapping = connected_components(edges).selectExpr(
                "node AS component", "component AS merged"
            )
            current_labels = union_all(
                df.select("node", "component") for df in (self._labels, endpoints)
            ).distinct()
            relabelled = current_labels.join(
                broadcast_if_small(component_mapping), "component", "left"
            )
            labels = materialize(
                relabelled.selectExpr(
                    "node", "coalesce(merged, component) AS component"
                )
            )
        component_sizes = labels.groupBy("component").agg(F.count("*").alias("n_nodes"))
        self._labels = broadcast_if_small(
            null_safe_join(labels, component_sizes, ["component"])
        )


def _generate_candidate_pairs(members: DataFrame, pivots: DataFrame) -> DataFrame:
    """Pair each pivot ``a`` with the lower-ranked members ``b`` from other components that pass the size filter."""
    a, b = (
        df.select("bucket", F.struct("*").alias(name))
        for df, name in ((pivots, "a"), (members, "b"))
    )
    candidates = b.join(a, "bucket").filter(
        "(a.priority, a.node) > (b.priority, b.node) AND a.component != b.component"
        " AND a.size <= b.reach AND b.size <= a.reach"
    )
    by_pair = candidates.groupBy(
        F.expr("least(a.node, b.node) AS low"),
        F.expr("greatest(a.node, b.node) AS high"),
    )
    pairs = by_pair.agg(
        F.min("a.node").alias("a"), F.expr("max(a.size + b.size) AS size")
    )
    return pairs.selectExpr("*", "if(a = low, high, low) AS b")


def _filter_unresolved_members(members: DataFrame) -> Counted:
    """Return the members that could still match a node from another component in their bucket."""
    bucket_stats = members.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("mixed"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
    )
    candidates = members.join(
        broadcast_if_small(bucket_stats.filter("mixed")), "bucket"
    )
    return Counted.of(
        candidates.filter("smallest <= reach AND size <= farthest").select(
            *members.columns
        )
    )
