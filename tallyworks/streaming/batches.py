"""Read an input folder as a stream and commit each micro-batch to a store exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyworks.session import ROCKSDB_STATE_SETTINGS, materialize
from tallyworks.sources.store import StoredTable, TableStore

Trigger = Mapping[str, Any]

# Process all available data, then stop. Pass {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# Tiered compaction: this many folders in one tier are merged into one folder in the next tier.
COMPACTION_INTERVAL = 16


class BatchChanges(NamedTuple):
    """The changes to commit for one micro-batch. ``staged`` tables are already written."""

    replace: Mapping[str, DataFrame] | None = None
    append: Mapping[str, DataFrame] | None = None
    staged: Mapping[str, StoredTable] | None = None
    notes: Mapping[str, Any] | None = None


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet files that arrive in ``folder`` as a stream."""
    return spark.readStream.schema(schema).parquet(folder)


def start_streaming_query(
    name: str,
    stream_df: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame, int], BatchChanges],
    trigger: Trigger,
    thin: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start an update-mode query that commits ``process_batch(batch_df, batch_id)`` per batch.

    Writes are idempotent because the batch ID is published in the same release as its changes. If
    the query fails between that release and its checkpoint, the replayed batch is detected. The
    checkpoint is kept inside the store so that the two are always moved or deleted together.

    Appended tables use tiered compaction, with ``thin`` as an optional row filter. The folder count
    and write amplification therefore grow only logarithmically with the number of batches. The
    state store defaults to RocksDB unless the session configures another provider.
    """
    last_batch_key = f"{name}_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get(last_batch_key, -1):
            # Already committed, but the batch must still run to update Spark's aggregation state.
            batch_df.write.format("noop").mode("append").save()
            return
        changes = process_batch(batch_df, batch_id)
        tables = {
            **store.stage_all(changes.replace, changes.append),
            **(changes.staged or {}),
        }
        store.publish(tables, {**(changes.notes or {}), last_batch_key: batch_id})
        if (num_folders := _count_folders_to_compact(batch_id + 1)) > 1:
            for table in changes.append or {}:
                store.compact(table, num_folders, thin)

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/checkpoints/{name}")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    # A query copies the session config when it starts, so the config can be restored afterwards.
    conf = stream_df.sparkSession.conf
    missing_keys = [
        key for key in ROCKSDB_STATE_SETTINGS if conf.get(key, None) is None
    ]
    try:
        for key in missing_keys:
            conf.set(key, ROCKSDB_STATE_SETTINGS[key])
        return writer.start()
    finally:
        for key in missing_keys:
            conf.unset(key)


def _count_folders_to_compact(num_appends: int) -> int:
    """Return how many of the latest folders to merge into one after ``num_appends`` appends."""
    quotient, remainder = divmod(num_appends, COMPACTION_INTERVAL)
    return (
        1
        if remainder
        else _count_folders_to_compact(quotient) + COMPACTION_INTERVAL - 1
    )


def union_with_stored(store: TableStore, table: str, df: DataFrame) -> DataFrame:
    """Union ``df`` with the same columns of a stored table, if the table exists."""
    return df.union(store.read(table).select(*df.columns)) if table in store else df


def with_running_summary(
    df: DataFrame, key_columns: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Return a stream whose batches hold the new rows and a running summary for each of their keys.

    The summary is a streaming aggregation, kept in Spark's state store and partially aggregated
    before the shuffle, so the cost of a batch is independent of history size and key skew.
    """
    summaries_df = df.groupBy(*key_columns).agg(*aggregates)
    return df.select(struct("*").alias("row")).unionByName(
        summaries_df.select(struct("*").alias("summary")), allowMissingColumns=True
    )


def split_rows_and_summaries(
    spark: SparkSession, batch_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a :func:`with_running_summary` batch into rows and summaries bound to ``spark``.

    A stateful query runs in its own session with adaptive query execution disabled, where joining
    the two DataFrames would send each skewed key to a single task.
    """
    view_name = f"batch_{uuid.uuid4().hex}"
    materialize(batch_df).createGlobalTempView(view_name)
    batch_df = spark.table(f"global_temp.{view_name}")
    spark.catalog.dropGlobalTempView(view_name)
    return (
        batch_df.filter("row IS NOT NULL").select("row.*"),
        batch_df.filter("summary IS NOT NULL").select("summary.*"),
    )
