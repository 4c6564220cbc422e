"""Extract the main text of web pages, using wrappers inferred for each layout of each host.

Each distinct page is reduced to its *outline*, an expression without text content (see :mod:`maisonry.llm.wrappers`),
and only outlines are shuffled. Tag path frequencies distinguish a host's layouts. Pages with the same path to their
headline form a *family*. Paths that are common in a family are treated as optional, and its pages with the same
uncommon paths form a *layout*. This limits a wrapper to about twenty times the tag paths of an average page,
regardless of how many layouts a host has.

A layout's outlines are aligned in hash order, so the result does not depend on input partitioning or duplicate pages.
Each text is also counted across all pages of its host, which detects template text even in layouts with few pages.
:mod:`maisonry.llm.article` then applies the matching wrapper to each page.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from maisonry.llm import wrappers
from maisonry.llm.article import (
    MIN_TEMPLATE_OCCURRENCES,
    content,
    extract_page_text,
    get_tag,
)
from maisonry.llm.batches import split_batches_by_bytes, sanitize_text
from maisonry.llm.markup import PROSE_LABELS, parse_page
from maisonry.llm.wrappers import PROSE, Term, generalise
from maisonry.operators.frames import null_safe_join, task_count
from maisonry.session import materialize

MAX_BROADCAST_BYTES = 64 << 20
# Approximate number of outlines, or partial wrappers from the previous round, that one task aligns.
FAN_IN = 256

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
_OCCURRENCE_TYPE = pa.struct(
    {
        "path": pa.int64(),
        "checksum": pa.int64(),
        "blocks": pa.list_(pa.int32()),
        "opens_path": pa.bool_(),
    }
)
_OUTLINE_SCHEMA = pa.schema(
    {
        "page_key": pa.int64(),
        "host": pa.string(),
        "family": pa.int64(),
        "paths": pa.list_(pa.int64()),
    }
    | {"outline": pa.string(), "sightings": pa.list_(_OCCURRENCE_TYPE)}
)
_BATCH_BYTES = 4 << 20
# These labels vary with the article's content and carry no layout information.
_CONTENT_LABELS = PROSE_LABELS | {PROSE, ""}
# A text is dominant at a tag path if it appears there on at least this fraction of the pages with that path.
_DOMINANT_TEXT_RATIO = 0.9
# A tag path is common in a family if at least this fraction of the family's pages contain it.
_COMMON_TEXT_RATIO = 0.05


def infer_wrappers(pages: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Infer one JSON ``wrapper`` per ``host`` and ``layout`` from all of its distinct pages."""
    return _align_outlines(
        _with_layouts(_build_outlines(_with_page_key(pages))), fan_in
    )


def extract_main_text(
    pages: DataFrame,
    known_wrappers: DataFrame | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the ``page_id``, ``url`` and main ``text`` of every row, with one block per line in page order.

    Wrappers are inferred from ``pages`` unless provided; layouts and recurring texts are always derived from ``pages``.
    These tables are broadcast if they fit in ``max_broadcast_bytes``. Otherwise the pages are shuffled once.

    Null or empty HTML and pages without an article produce empty text. A page without a URL or a wrapper is processed
    in isolation. Null ids and duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    There is no limit on page length or nesting depth. Where a page differs from its wrapper, aligning two sibling lists
    takes time proportional to the product of their lengths.
    """
    keyed_pages = _with_page_key(pages)
    outlines = _build_outlines(keyed_pages)
    page_layouts = _with_layouts(outlines)
    layout_wrappers = (
        _align_outlines(page_layouts, FAN_IN)
        if known_wrappers is None
        else known_wrappers
    )
    layout_wrappers = materialize(layout_wrappers.select("layout", "wrapper"))
    page_metadata = materialize(
        page_layouts.select("page_key", "layout").join(
            _find_recurring_blocks(outlines), "page_key", "left"
        )
    )

    if not _fits_in_bytes(
        layout_wrappers, F.octet_length("wrapper"), max_broadcast_bytes
    ):
        joined = null_safe_join(
            keyed_pages,
            null_safe_join(page_metadata, layout_wrappers, ["layout"], "left"),
            ["page_key"],
            "left",
        )
    else:
        can_broadcast = _fits_in_bytes(
            page_metadata,
            64 + 8 * F.greatest(F.size("recurring"), F.lit(0)),
            max_broadcast_bytes,
        )
        joined = keyed_pages.join(
            F.broadcast(page_metadata) if can_broadcast else page_metadata,
            "page_key",
            "left",
        )
        joined = joined.join(F.broadcast(layout_wrappers), "layout", "left")
    return joined.mapInArrow(
        _extract_text_batches, "page_id long, url string, text string"
    )


def _with_page_key(pages: DataFrame) -> DataFrame:
    host = F.regexp_extract(F.lower(sanitize_text("url")), _HOST_PATTERN, 1).alias(
        "host"
    )
    normalized = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        sanitize_text("html").alias("html"),
        host,
    )
    return normalized.withColumn("page_key", F.xxhash64("host", "html"))


def _fits_in_bytes(df: DataFrame, row_bytes: Column, max_bytes: int) -> bool:
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def _build_outlines(pages: DataFrame) -> DataFrame:
    pages_with_host = pages.where("host != ''").select("page_key", "host", "html")
    return materialize(
        pages_with_host.mapInArrow(
            _outline_batches, from_arrow_schema(_OUTLINE_SCHEMA)
        ).dropDuplicates(["page_key"])
    )


def _with_layouts(outlines: DataFrame) -> DataFrame:
    """Add each outline's ``layout`` and its ``own_paths``, the paths that are too rare to be part of a template."""
    page_paths = outlines.select("page_key", "family", F.explode("paths").alias("path"))
    family_sizes = outlines.groupBy("family").agg(F.count("*").alias("pages"))
    path_counts = null_safe_join(
        page_paths.groupBy("family", "path").count(), family_sizes, ["family"]
    )
    uncommon_paths = null_safe_join(
        page_paths,
        path_counts.where(F.col("count") < _COMMON_TEXT_RATIO * F.col("pages")),
        ["family", "path"],
    )
    is_page_specific = F.col("count") <= MIN_TEMPLATE_OCCURRENCES
    variants = uncommon_paths.groupBy("page_key").agg(
        F.bit_xor(F.when(~is_page_specific, F.col("path"))).alias("variant"),
        F.collect_list(F.when(is_page_specific, F.col("path"))).alias("own_paths"),
    )
    layout = F.xxhash64("family", "variant").alias("layout")
    return materialize(
        outlines.join(variants, "page_key", "left").select(
            "page_key", "host", layout, "outline", "own_paths"
        )
    )


def _align_outlines(outlines: DataFrame, fan_in: int) -> DataFrame:
    """Merge each layout's outlines into one wrapper by tree reduction, aligning about ``fan_in`` inputs per group."""
    if fan_in < 2:
        raise ValueError(f"a task must align two expressions or more, got {fan_in}")
    group_counts = materialize(
        outlines.groupBy("layout").agg(F.ceil(F.count("*") / fan_in).alias("groups"))
    )
    partials = null_safe_join(outlines, group_counts, ["layout"]).selectExpr(
        "host",
        "layout",
        "pmod(page_key, groups) AS group",
        "page_key AS rank",
        "outline AS wrapper",
        "own_paths",
    )
    max_groups = group_counts.agg(F.max("groups")).first()[0] or 1
    num_partitions = task_count(outlines)
    while True:
        grouped = partials.repartition(num_partitions, "layout", "group").groupBy(
            "layout", "group"
        )
        merged = grouped.applyInArrow(
            _align_group, "host string, layout long, group long, wrapper string"
        )
        if max_groups == 1:
            return merged.drop("group")
        partials = merged.withColumns(
            {"rank": F.col("group"), "group": F.expr(f"group DIV {fan_in}")}
        )
        max_groups = -(-max_groups // fan_in)


def _find_recurring_blocks(outlines: DataFrame) -> DataFrame:
    """Build the ``recurring`` map for :func:`extract_page_text` per ``page_key``. No row grows with host size."""
    occurrences = outlines.select("page_key", F.inline("sightings"))
    text_counts = (
        occurrences.groupBy("path", "checksum")
        .count()
        .where(F.col("count") > MIN_TEMPLATE_OCCURRENCES)
    )
    path_counts = (
        occurrences.where("opens_path").groupBy("path").agg(F.count("*").alias("pages"))
    )
    text_stats = null_safe_join(text_counts, path_counts, ["path"]).withColumn(
        "is_usual", F.col("count") >= _DOMINANT_TEXT_RATIO * F.col("pages")
    )
    recurring = null_safe_join(occurrences, text_stats, ["path", "checksum"])
    blocks = recurring.select(
        "page_key", F.explode("blocks").alias("block"), "is_usual"
    )
    entries = F.collect_list(F.struct("block", "is_usual"))
    return blocks.groupBy("page_key").agg(
        F.map_from_entries(entries).alias("recurring")
    )


def _outline_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES, "html"):
        rows = [
            row | _summarize_page(parse_page(row["html"]), _hash(row["host"]))
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, _OUTLINE_SCHEMA)


def _summarize_page(page: Term, host_hash: int) -> dict:
    """Return a page's family, tag paths, outline, and one occurrence record per distinct path and text.

    Only the first record for each path sets ``opens_path``, so that a page is counted once per path.
    """
    texts_by_path = {}
    headline_paths = []
    queue = [(host_hash, page)]
    for path, term in queue:
        queue += [(_hash(part.label, path), part) for part in content(term)]
        headline_paths += [path] if get_tag(term) == "h1" else []
        for block_id, text in term.blocks:
            texts_by_path.setdefault(path, {}).setdefault(text, []).append(block_id)
    return {
        "family": next(iter(headline_paths), host_hash),
        "paths": list(
            {
                path
                for path, term in _iter_terms_with_path_hash(page, host_hash)
                if term.label not in _CONTENT_LABELS
            }
        ),
        "outline": wrappers.dumps(page),
        "sightings": [
            (path, _hash(text), block_ids, not index)
            for path, blocks_by_text in texts_by_path.items()
            for index, (text, block_ids) in enumerate(blocks_by_text.items())
        ],
    }


def _iter_terms_with_path_hash(
    page: Term, host_hash: int
) -> Iterator[tuple[int, Term]]:
    """Yield each term with the hash of its host and tag path, breadth-first.

    A term's children are read only after it is yielded, so the caller can prune them.
    """
    queue = [(host_hash, page)]
    for path, term in queue:
        yield path, term
        queue += [(_hash(part.label, path), part) for part in term.parts]


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed % 2**64) - 2**63


def _align_group(group: pa.Table) -> pa.Table:
    def load_pruned_term(row: dict) -> Term:
        page = wrappers.loads(row["wrapper"])
        if page_specific_paths := set(row.get("own_paths") or ()):
            for path, term in _iter_terms_with_path_hash(page, _hash(row["host"])):
                term.parts = [
                    part
                    for part in term.parts
                    if _hash(part.label, path) not in page_specific_paths
                ]
        return page

    wrapper = reduce(
        lambda *pair: generalise(pair),
        map(load_pruned_term, group.sort_by("rank").to_pylist()),
    )
    return group.select(["host", "layout", "group"])[:1].append_column(
        "wrapper", [[wrappers.dumps(wrapper)]]
    )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES, "html"):
        serialized_wrappers = batch["wrapper"].to_pylist()
        wrapper_cache = {
            wrapper_json: wrappers.loads(wrapper_json)
            for wrapper_json in set(serialized_wrappers) - {None}
        }
        rows = zip(batch["html"], serialized_wrappers, batch["recurring"].to_pylist())
        texts = [
            extract_page_text(
                html.as_py(), wrapper_cache.get(wrapper_json), dict(recurring or ())
            )
            for html, wrapper_json, recurring in rows
        ]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
