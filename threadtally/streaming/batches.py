"""Helpers for micro-batch stream processing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadtally.sources.scratch import cached, job_space

# Streaming state never expires, so store it on disk rather than on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    stream: DataFrame, checkpoint_dir: str, handler: Callable[[DataFrame, int], object]
) -> StreamingQuery:
    """Call ``handler(batch_df, batch_id)`` per micro-batch until all available files are processed.

    Each batch is eagerly cached, so it is computed once however often the handler reads it. A
    failed batch is replayed with the same ID, so the handler must be idempotent.

    State is stored in RocksDB unless the session configures its own state store provider.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), job_space():
            handler(batch_df, batch_id)

    conf = stream.sparkSession.conf
    # A query copies the session config at startup, so the overrides can be unset afterwards.
    with ExitStack() as cleanup_stack:
        for name, value in _STATE_STORE_SETTINGS.items():
            if conf.get(name, None) is None:
                conf.set(name, value)
                cleanup_stack.callback(conf.unset, name)
        return (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears.

    ``dropDuplicates`` would shuffle every duplicate to the task that holds the key's state, whereas
    an aggregation combines them map-side. A key is new if its first and last batch timestamps
    match. This is safe on retry because a replayed batch keeps its ``current_timestamp``.
    """
    value_cols = [name for name in stream.columns if name not in key_cols]
    value_aggs = [F.min(F.struct(*value_cols)).alias("row")] if value_cols else []
    is_new = F.col("first_seen") == F.col("last_seen")
    row_struct = F.struct(*key_cols, *(f"row.{name}" for name in value_cols))
    # A plain filter would propagate the aggregate's sort order, which breaks caching in Spark 4.1.
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*key_cols)
        .agg(
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
            *value_aggs,
        )
        .select(F.inline(F.when(is_new, F.array(row_struct))))
    )
