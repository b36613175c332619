"""Update a stored table by key, at a cost that scales with the update rather than the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyworks.sources.store import PART_COLUMN, StoredTable, TableStore


class BucketUpdate:
    """An update to the rows of a table that match ``keys``, a single-column DataFrame.

    The table is bucketed by a hash of the key, and only the affected buckets are read and
    rewritten. The bucket count is the session's shuffle partition count at the first update. A
    table that isn't bucketed yet needs a one-time full rewrite.
    """

    def __init__(self, store: TableStore, name: str, keys: DataFrame):
        self._store, self._name = store, name
        is_bucketed = name in store and PART_COLUMN in store.tables[name].columns
        note_key = f"{name}_buckets"
        default_buckets = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
        self.notes = {
            note_key: store.notes[note_key] if is_bucketed else default_buckets
        }
        self._bucket = pmod(xxhash64(*keys.columns), lit(self.notes[note_key])).cast(
            "int"
        )
        self._touched = None
        if is_bucketed:
            self._touched = {
                bucket for (bucket,) in keys.select(self._bucket).distinct().collect()
            }

    def stored(self) -> DataFrame:
        """Read the affected buckets, including hidden columns. The table must exist."""
        return self._store.read_parts(self._name, self._touched)

    def stage(self, df: DataFrame) -> StoredTable:
        """Stage ``df`` to replace :meth:`stored`; return the full table to publish with ``notes``."""
        bucketed = df.withColumn(PART_COLUMN, self._bucket).hint(
            "rebalance", PART_COLUMN
        )
        staged = self._store.stage(self._name, bucketed)
        if self._touched is None:
            return staged
        return self._store.tables[self._name].without_parts(self._touched).plus(staged)
