"""Helpers for starting and running streaming queries.

By default, a query processes all available input and stops. Restarting it with the same checkpoint
resumes where it left off. With ``spark.keyloom.triggerInterval`` set, it runs until stopped.

State is stored in one of two places, both under the checkpoint. Simple aggregations use Spark's
state store. State that needs several shuffles per micro-batch, such as per-partition stream time,
is maintained in Parquet tables by a ``foreachBatch`` handler.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keyloom import settings
from keyloom.plans.lineage import scratch_scope
from keyloom.sources.stored import KeyedTable
from keyloom.sources.topics import Topic

BatchHandler = Callable[[DataFrame, str], object]

# Use on-disk state with changelog checkpointing, unless the session overrides these settings.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def runs_until_stopped(spark: SparkSession) -> bool:
    """Return whether queries are configured to run until stopped."""
    return bool(spark.conf.get(settings.TRIGGER_INTERVAL, None))


def start_foreach_batch(
    stream: DataFrame, handler: BatchHandler, checkpoint: str, mode: str = "append"
) -> StreamingQuery:
    """Start a query that calls ``handler(batch, write_id)`` for every micro-batch.

    A micro-batch replayed after a failure has the same rows and write ID. A handler has
    exactly-once semantics if it uses that ID for all writes and reads its state as it was
    before that write.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope():
            handler(batch, f"{query_id}-{batch_id}")

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", f"{checkpoint}/query")
    if interval := spark.conf.get(settings.TRIGGER_INTERVAL, None):
        writer = writer.trigger(processingTime=interval)
    else:
        writer = writer.trigger(availableNow=True)
    with settings.overridden(spark, _query_defaults(spark)):
        return writer.start()


def run_stages(spark: SparkSession, *stages: Callable[[], StreamingQuery]) -> None:
    """Run a pipeline of dependent queries and wait for them to terminate.

    Queries run sequentially, or concurrently if a trigger interval is set. When running
    concurrently, all queries are stopped as soon as one stops or fails.
    """
    is_long_running = runs_until_stopped(spark)
    queries: list[StreamingQuery] = []
    try:
        for start_query in stages:
            queries.append(start_query())
            if not is_long_running:
                queries[-1].awaitTermination()
        while is_long_running and not any(
            query.awaitTermination(1) for query in queries
        ):
            continue
    finally:
        for query in queries:
            query.stop()


def run_foreach_batch(
    stream: DataFrame, handler: BatchHandler, checkpoint: str, mode: str = "append"
) -> None:
    """Start a query with :func:`start_foreach_batch` and wait for it to terminate."""
    run_stages(
        stream.sparkSession,
        lambda: start_foreach_batch(stream, handler, checkpoint, mode),
    )


def publish_stream(
    records: DataFrame, topic: Topic, checkpoint: str, mode: str = "append"
) -> None:
    """Publish a stream to a topic. Use ``mode="update"`` for an aggregate's changed rows."""
    run_foreach_batch(
        records, _make_idempotent_handler(topic.has, topic.publish), checkpoint, mode
    )


def upsert_stream(aggregate: DataFrame, table: KeyedTable, checkpoint: str) -> None:
    """Keep a table in sync with a streaming aggregate by upserting its changed rows."""
    run_foreach_batch(
        aggregate,
        _make_idempotent_handler(table.has, table.upsert),
        checkpoint,
        "update",
    )


def read_state_store(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read a streaming aggregate's saved ``key`` and ``value`` structs without modifying them."""
    return (
        spark.read.format("statestore")
        .load(f"{checkpoint}/query")
        .select("key", "value")
    )


def _make_idempotent_handler(
    is_written: Callable[[str], bool], write: BatchHandler
) -> BatchHandler:
    """Wrap ``write`` so that batches already written go to the ``noop`` sink instead.

    The state store only commits a micro-batch whose rows were computed, even during a replay.
    """

    def process_batch(batch: DataFrame, write_id: str) -> None:
        if is_written(write_id):
            batch.write.format("noop").mode("append").save()
        else:
            write(batch, write_id)

    return process_batch


def _query_defaults(spark: SparkSession) -> dict[str, object]:
    defaults = {
        **_STATE_STORE_CONF,
        settings.SHUFFLE_PARTITIONS: settings.get_shuffle_partitions(spark),
    }
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
