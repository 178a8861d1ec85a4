"""Micro-batch execution of streaming queries."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from nearwise.plans.workspace import cached, temporary_steps
from nearwise.session import ROCKSDB, STATE_STORE
from nearwise.sources.files import Folder

BatchHandler = Callable[[DataFrame, int | None], object]

_MAX_TASKS = 100_000
_LOG = logging.getLogger(__name__)


def drain(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    *,
    output_mode: str = "append",
) -> None:
    """Process all new data since the last run with ``handler(df, batch_id)``, then stop.

    Offsets and state are stored in ``checkpoint``. On restart, Spark replays the uncommitted batch with
    the same ID, so a handler that passes the ID to its table writes is idempotent. If no data has
    ever arrived, the handler gets an empty batch with an ID of None so it can create its tables.
    Intermediate tables are cleaned up after each batch.
    """
    spark = stream_df.sparkSession
    view_name = f"batch_{uuid.uuid4().hex}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The batch belongs to the streaming query's session, where AQE is disabled. A global temp view
        # exposes it to the caller's session, so AQE can split skewed keys in the handler's joins.
        # Coalescing drops a stateful operator's output ordering, which Spark's cache cannot inherit.
        batch_df.coalesce(_MAX_TASKS).createOrReplaceGlobalTempView(view_name)
        try:
            with temporary_steps(), cached(
                spark.table(f"global_temp.{view_name}")
            ) as cached_df:
                # State is committed only once every partition has been read, even on a replay.
                row_count = cached_df.count()
                _LOG.info(
                    "Handling batch %d of %s: %d rows", batch_id, checkpoint, row_count
                )
                handler(cached_df, batch_id)
        finally:
            spark.catalog.dropGlobalTempView(view_name)

    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(spark):
        query = writer.start(checkpointLocation=checkpoint)
    query.awaitTermination()
    if not Folder(spark, f"{checkpoint}/commits").names():
        handler(spark.createDataFrame([], stream_df.schema), None)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the off-heap RocksDB state store for queries started in this context, unless one is already configured."""
    if spark.conf.get(STATE_STORE, None):
        yield
        return
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE)
