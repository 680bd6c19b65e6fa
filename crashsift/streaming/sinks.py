"""Exactly-once streaming sinks: no rows are lost or duplicated on restart.

Each table has its own checkpoint in the output folder.
"""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from crashsift.session import create_small_dataframe
from crashsift.sources.editions import SnapshotTable
from crashsift.sources.files import exists
from crashsift.sources.outputs import OutputFolder
from crashsift.sources.tables import table_path

# Use RocksDB because the queries keep state for every ID seen, which outgrows the executor heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    By default a job processes all available data and then stops. With an ``every`` interval, such
    as ``"1 minute"``, it keeps running. ``files_per_batch`` limits the size of a micro-batch.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def append_streams(
    output: OutputFolder, streams: Mapping[str, DataFrame], trigger: TriggerConfig
) -> dict[str, DataFrame]:
    """Append each stream to the table with the same name, and return the tables."""
    writers = {
        name: stream.writeStream.format("parquet").option(
            "path", table_path(output.path, name)
        )
        for name, stream in streams.items()
    }
    _run_queries(output, writers, trigger)
    return {
        name: _read_table_or_empty(output, name, stream.schema)
        for name, stream in streams.items()
    }


def publish_aggregate(
    output: OutputFolder, name: str, aggregate: DataFrame, trigger: TriggerConfig
) -> DataFrame:
    """Publish a snapshot of a small streaming aggregation after every micro-batch."""
    table = SnapshotTable(output.spark, table_path(output.path, name))
    writer = aggregate.writeStream.outputMode("complete")
    _run_queries(
        output,
        {name: writer.foreachBatch(lambda batch_df, _: table.publish(batch_df))},
        trigger,
    )
    return table.read(aggregate.schema)


def publish_running_counts(
    output: OutputFolder,
    name: str,
    deltas: DataFrame,
    trigger: TriggerConfig,
    *,
    keys: Sequence[str],
    present: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Maintain a small table of running counts by applying each micro-batch's ``accidents`` deltas.

    ``present`` transforms the counts into the published table. Snapshot n covers batches 0 to n,
    which makes writes idempotent: a batch replayed after being published is not applied again.
    """
    table = SnapshotTable(output.spark, table_path(output.path, name))
    initial_df = present(
        create_small_dataframe(output.spark, [], deltas.schema.toDDL())
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.edition():
            # A replayed batch must still be executed to update the state store.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        combined_df = batch_df.union(
            table.read(initial_df.schema).select(batch_df.columns)
        )
        table.publish(
            present(
                combined_df.groupBy(*keys).agg(F.sum("accidents").alias("accidents"))
            )
        )

    _run_queries(output, {name: deltas.writeStream.foreachBatch(merge_batch)}, trigger)
    return table.read(initial_df.schema) if table.edition() >= 0 else initial_df


def _run_queries(
    output: OutputFolder,
    writers: Mapping[str, DataStreamWriter],
    trigger: TriggerConfig,
) -> None:
    """Run the queries concurrently until all terminate; if one fails, stop the others."""
    trigger_options = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    queries = []
    try:
        for name, writer in writers.items():
            writer = writer.option(
                "checkpointLocation", f"{output.path}/_checkpoints/{name}"
            )
            with _use_state_store_defaults(output.spark):
                queries.append(writer.trigger(**trigger_options).start())
        running = queries
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `STATE_STORE_DEFAULTS` for unset keys; a query copies them at startup."""
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _read_table_or_empty(
    output: OutputFolder, name: str, schema: StructType
) -> DataFrame:
    """Read a table, or return an empty DataFrame if the stream has not written anything yet."""
    if exists(output.spark, table_path(output.path, name)):
        return output.read(name, schema)
    return create_small_dataframe(output.spark, [], schema.toDDL())
