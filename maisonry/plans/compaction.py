"""Compaction job for the small writes that batch and streaming jobs accumulate in a store."""

from collections.abc import Sequence

from maisonry.store import Store


def compact_store(
    store: Store, names: Sequence[str] | None = None, whole: bool = False
) -> list[str]:
    """Compact the named tables (all tables by default) to keep reads fast.

    Afterwards a read lists one folder per year, month or department partition, or one folder for an unpartitioned
    table, regardless of the number of writes. Partitions already in one folder are skipped unless ``whole`` is set.

    Data is unchanged, and labelled batches that were already applied are still skipped. Loads may run concurrently,
    and an interruption leaves every table consistent. Returns the names of the tables that were compacted.
    """
    tables = {table.name: table for table in store.tables()}
    if unknown_tables := set(names or ()) - tables.keys():
        raise ValueError(
            f"the store has not written these tables: {sorted(unknown_tables)}"
        )
    selected_names = tables if names is None else names
    return [
        name
        for name in selected_names
        if store.compact(tables[name], tolerated=0 if whole else 1)
    ]
