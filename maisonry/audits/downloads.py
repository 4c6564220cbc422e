"""Audits of downloaded data: completeness and changes between downloads."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maisonry.operators.frames import broadcast_if_small
from maisonry.operators.history import slice_history, with_neighbours
from maisonry.session import materialize
from maisonry.sources.bond_yields import HISTORY_START, monthly_yields
from maisonry.sources.portal import listing_codes
from maisonry.sources.sale_files import (
    REGISTER_COLUMNS,
    parse_file_paths,
    parse_sale_lines,
)


def listing_coverage(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile listed files with fetched files. Files with status ``missing`` or ``empty`` must be refetched."""
    join_keys = ["annee", "departement", "code"]
    links = listing_codes(pages).dropna(subset=join_keys)
    fetches = parse_file_paths(files)
    listed = links.groupBy(*join_keys).agg(
        F.count_distinct("page_id").alias("n_listings")
    )
    landed_at = F.when(F.length("content") > 0, F.col("fetched_at"))
    fetched = fetches.groupBy(*join_keys).agg(
        F.count("*").alias("n_fetches"), F.max(landed_at).alias("last_landed_at")
    )
    status = (
        F.when(F.col("n_listings") == 0, "unlisted")
        .when(F.col("n_fetches") == 0, "missing")
        .when(F.isnull("last_landed_at"), "empty")
        .otherwise("landed")
    )
    return (
        listed.join(fetched, join_keys, "full")
        .fillna(0, ["n_listings", "n_fetches"])
        .withColumn("status", status)
    )


def file_revisions(files: DataFrame) -> DataFrame:
    """Count the lines kept, added and removed between consecutive downloads of each file.

    Lines are compared as a multiset of their register columns, so row order and quoting are ignored. Only files
    involved in a revision are parsed, and lines of byte-identical files are counted without being compared.
    """
    fetches = parse_file_paths(files).filter(F.isnotnull("content"))
    keys = ["path"]
    order_by = ["fetched_at", "file_id"]
    digests = materialize(
        fetches.select(*keys, *order_by, F.sha2("content", 256).alias("digest"))
    )
    revisions = materialize(
        with_neighbours(
            slice_history(digests, keys, order_by),
            keys,
            order_by,
            previous=["file_id", "digest"],
        )
        .filter(F.isnotnull("previous_file_id"))
        .selectExpr(
            "file_id",
            "path",
            "previous_file_id",
            "digest = previous_digest AS same_bytes",
        )
    )

    # Each fetch is the new version in its own revision and the old version in the next one.
    # When both versions are byte-identical, only the new one needs to be read.
    file_ids = F.when(F.col("same_bytes"), F.array("file_id")).otherwise(
        F.array("file_id", "previous_file_id")
    )
    versions = revisions.select(
        F.col("file_id").alias("revision"),
        "same_bytes",
        F.explode(file_ids).alias("file_id"),
    )
    revision_lookup = versions.groupBy("file_id").agg(
        F.collect_list(F.struct("revision", "same_bytes")).alias("uses")
    )
    lines = parse_sale_lines(
        fetches.join(broadcast_if_small(revision_lookup), "file_id")
    ).select("*", F.inline("uses"))

    is_new = F.col("file_id") == F.col("revision")
    is_identical = F.col("same_bytes")
    new_count = F.col("now")
    old_count = F.col("before")
    kept_count = F.least("now", "before")
    counts = {
        "n_kept": kept_count,
        "n_added": new_count - kept_count,
        "n_removed": old_count - kept_count,
    }
    changes = (
        lines.groupBy(
            "revision",
            *(F.when(~is_identical, F.col(name)) for name in REGISTER_COLUMNS)
        )
        .agg(
            F.count_if(is_new).alias("now"),
            F.count_if(~is_new | is_identical).alias("before"),
        )
        .groupBy(F.col("revision").alias("file_id"))
        .agg(*(F.sum(count).alias(name) for name, count in counts.items()))
    )
    revision_counts = revisions.join(changes, "file_id", "left").fillna(0, list(counts))
    return revision_counts.select(
        "file_id", "path", "previous_file_id", *counts, "same_bytes"
    )


def yield_revisions(payloads: DataFrame, since: date = HISTORY_START) -> DataFrame:
    """Summarize how often, and by how much, each month's yield changed between consecutive downloads."""
    keys = ["date_obs"]
    order_by = ["fetched_at", "payload_id"]
    yields = with_neighbours(
        slice_history(monthly_yields(payloads, since), keys, order_by),
        keys,
        order_by,
        ["valeur"],
    )
    abs_change = F.abs(F.col("valeur") - F.coalesce("previous_valeur", "valeur"))
    return yields.groupBy("date_obs").agg(
        F.count("*").alias("n_payloads"),
        F.min_by("valeur", "position").alias("first_valeur"),
        F.max_by("valeur", "position").alias("last_valeur"),
        F.count_if(abs_change > 0).alias("n_revisions"),
        F.max(abs_change).alias("largest_revision"),
        F.max(F.when(abs_change > 0, F.col("fetched_at"))).alias("last_revised_at"),
    )
