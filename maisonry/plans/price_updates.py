"""Incremental price update that reads only the changed partitions of the stored register.

A median cannot be updated from a delta, so each affected commune-year is recomputed from all of its sales. Most of them
are in one register partition, but files can also contain lines from other departments. ``priced_parts`` therefore
indexes the communes with sales in each partition. It identifies the prices that depended on a changed partition and the
unchanged partitions that must also be read. An extra row per partition records its ``stamp`` as of the last update.
"""

import time
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maisonry.operators.constraints import cast_to_schema
from maisonry.operators.frames import broadcast_if_small
from maisonry.plans.places import register_communes
from maisonry.plans.prices import ORPHAN_PRICES, log_yearly_prices, merge_or_quarantine
from maisonry.plans.upserts import delete_prices
from maisonry.prices.cleaning import clean_sales, line_department, select_departments
from maisonry.prices.statistics import COMMUNE_YEAR, yearly_prices
from maisonry.schemas import PRICES, REGISTER, Table
from maisonry.session import materialize, scratch_scope
from maisonry.store import Store, partition_column

PRICED_PARTS = Table(
    "priced_parts",
    {
        "register_part": "string",
        "annee": "smallint",
        "code_insee": "string",
        "stamp": "string",
    },
    part=("annee",),
)

_COMMUNE_YEAR_KEYS = ["annee", "code_insee"]


@scratch_scope()
def update_prices(store: Store) -> list[str]:
    """Recompute prices for the commune-years whose register lines have changed since the last update.

    The resulting yearly prices match those of ``rebuild_prices``, so a price left with too few sales is deleted.
    Unknown communes are registered; if that is not possible, their prices go to ``orphan_prices``. Quarterly prices
    are preserved, as are prices for commune-years that never had a sale in the register.

    Changes are detected regardless of which job made them. The next run completes an interrupted one, even if the
    register has changed again. Returns the changed ``YEAR_DEPT`` partitions and writes nothing if there are none.
    Do not run concurrently with itself.
    """
    started = time.monotonic()
    stamps = store.stamps(REGISTER)
    last_stamps = dict(
        store.read(PRICED_PARTS).groupBy("register_part").agg(F.max("stamp")).collect()
    )
    changed = sorted(
        {partition for partition, _ in stamps.items() ^ last_stamps.items()}
    )
    if not changed:
        return changed

    is_changed = F.col("register_part").isin(changed)
    lines = _read_covered_lines(store, changed)
    stamp_rows = _build_stamp_rows(store, changed, stamps)
    sales = materialize(_select_valid_sales(lines))
    new_index = cast_to_schema(
        sales.select("register_part", *_COMMUNE_YEAR_KEYS).distinct(), PRICED_PARTS
    )
    # Until the final write, a changed partition has no stamp and is indexed under both its old and new communes.
    is_outdated = is_changed & F.isnotnull("stamp")
    store.merge(
        PRICED_PARTS,
        stamp_rows,
        lambda target, _: target.filter(~is_outdated).unionByName(new_index).distinct(),
    )

    index = store.read(
        PRICED_PARTS, {partition.partition("_")[0] for partition in changed}
    ).dropna(subset="code_insee")
    stale = broadcast_if_small(
        index.filter(is_changed).select(*_COMMUNE_YEAR_KEYS).distinct()
    )
    related = (
        index.filter(~is_changed)
        .join(stale, _COMMUNE_YEAR_KEYS, "left_semi")
        .select("register_part")
        .distinct()
    )
    related_sales = _select_valid_sales(
        _read_covered_lines(store, [partition for (partition,) in related.collect()])
    )
    prices = materialize(
        yearly_prices(
            sales.unionByName(
                related_sales.join(stale, _COMMUNE_YEAR_KEYS, "left_semi")
            )
        )
    )

    register_communes(store, lines)
    merge_or_quarantine(store, prices)
    for table in filter(store.exists, (PRICES, ORPHAN_PRICES)):
        affected = (
            store.read(table)
            .filter(F.isnull("trimestre"))
            .join(stale, _COMMUNE_YEAR_KEYS, "left_semi")
        )
        delete_prices(
            store, table, affected.join(prices, list(COMMUNE_YEAR), "left_anti")
        )
    log_yearly_prices(store, "update_prices", prices, started)

    final_index = new_index.unionByName(stamp_rows.dropna(subset="stamp"))
    store.merge(
        PRICED_PARTS,
        stamp_rows,
        lambda target, _: target.filter(~is_changed).unionByName(final_index),
    )
    return changed


def _read_covered_lines(store: Store, partitions: Sequence[str]) -> DataFrame:
    return select_departments(store.read(REGISTER, partitions), line_department())


def _select_valid_sales(lines: DataFrame) -> DataFrame:
    return clean_sales(lines).select(
        partition_column(REGISTER).alias("register_part"), *COMMUNE_YEAR, "prix_m2"
    )


def _build_stamp_rows(
    store: Store, partitions: Sequence[str], stamps: Mapping[str, str]
) -> DataFrame:
    """Build one stamp row per partition. The stamp is null if the partition no longer has any lines."""
    columns = {
        "register_part": partitions,
        "stamp": pa.array(map(stamps.get, partitions), pa.string()),
    }
    year = F.substring_index("register_part", "_", 1).try_cast("smallint")
    return cast_to_schema(
        store.spark.createDataFrame(pa.table(columns)).withColumn("annee", year),
        PRICED_PARTS,
    )
