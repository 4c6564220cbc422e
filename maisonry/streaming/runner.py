"""Run a streaming query until all available input has been processed."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from maisonry.session import changed_settings, scratch_scope
from maisonry.store import Store

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# For low-cardinality aggregations. Every state partition writes a file per micro-batch, even when nearly empty.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "8"}
# For aggregations whose state exceeds the heap. Row count tracking is off because it adds a read to every write.
LARGE_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def run_available_batches(
    store: Store,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    conf: Mapping[str, str] | None = None,
) -> None:
    """Call ``process_batch`` with each available micro-batch of new or updated rows and its batch ID.

    The checkpoint is kept in the store, next to the output tables. On restart, an unfinished batch is replayed
    with the same ID, so ``process_batch`` must be idempotent. Its scratch tables are deleted when it returns, so
    the stream only ever needs scratch space for one batch. ``conf`` applies only to this query, which copies it
    at startup.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/_progress/{name}")
        .trigger(availableNow=True)
        .foreachBatch(scratch_scope()(process_batch))
    )
    with changed_settings(stream_df.sparkSession, conf or {}):
        query = writer.start()
    query.awaitTermination()
