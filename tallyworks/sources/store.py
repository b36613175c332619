"""A store of Parquet tables with atomic multi-table commits.

The accounting tables must stay consistent with each other: lines depend on documents, and KPIs on
both. Overwriting them one by one would expose partial updates to readers and lose the old data if
the job failed. Instead, data is always written to a new folder under ``data/``, and a numbered
manifest under ``releases/`` then lists each table's folders. Readers use the latest manifest.

Columns prefixed with an underscore are internal to storage and hidden from regular reads.
A table with the integer column ``_part`` is partitioned by it, with one folder per value.

The store never deletes data; :meth:`TableStore.unused_folders` lists what a retention job may
remove. Only one writer at a time is supported.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Collection, Mapping
from functools import partial, reduce
from itertools import groupby
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.errors import StoreError
from tallyworks.session import (
    COMPACT_PARQUET,
    run_concurrently,
    scratch_folder,
    create_small_dataframe,
)
from tallyworks.sources import files

PART_COLUMN = "_part"


class StoredTable(NamedTuple):
    """Table metadata: the schema as JSON and the data folders, relative to the store root."""

    schema: dict[str, Any]
    folders: list[str]

    @property
    def columns(self) -> dict[str, str]:
        """Data types by column name, including hidden columns."""
        fields = StructType.fromJson(self.schema)
        return {field.name: field.dataType.simpleString() for field in fields}

    def plus(self, other: StoredTable) -> StoredTable:
        """Return a copy with the folders of ``other`` appended. The columns must match."""
        if other.columns != self.columns:
            raise StoreError(f"Can't append columns {other.columns} to {self.columns}")
        return StoredTable(self.schema, self.folders + other.folders)

    def only_parts(self, partitions: Collection[int]) -> StoredTable:
        """Return a copy restricted to the given ``_part`` values."""
        folder_names = {f"{PART_COLUMN}={value}" for value in partitions}
        return self._replace(
            folders=[x for x in self.folders if x.rpartition("/")[2] in folder_names]
        )

    def without_parts(self, partitions: Collection[int]) -> StoredTable:
        """Return a copy that excludes the given ``_part`` values."""
        excluded = set(self.only_parts(partitions).folders)
        return self._replace(
            folders=[folder for folder in self.folders if folder not in excluded]
        )


class TableStore:
    """The tables under ``root`` as of their latest release.

    ``notes`` holds small metadata values committed with the tables, such as the last applied batch
    ID. ``series`` names the manifest folder: work in progress uses a separate series that shares
    the same data folders but is not visible to readers.
    """

    def __init__(self, spark: SparkSession, root: str, series: str = "releases"):
        self.spark = spark
        self.root = root.rstrip("/")
        self._series = f"{self.root}/{series}"
        self.release = 0
        self.tables: dict[str, StoredTable] = {}
        self.notes: dict[str, Any] = {}
        if manifests := files.glob(spark, f"{self._series}/*.json"):
            self._load(manifests[-1].path)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def as_of(self, release: int) -> TableStore:
        """Return a snapshot of the store at the given release."""
        if not 1 <= release <= self.release:
            raise StoreError(f"{self.root} has no release {release}")
        snapshot = copy.copy(self)
        snapshot._load(self._release_path(release))
        return snapshot

    def preview(
        self,
        tables: Mapping[str, StoredTable],
        notes: Mapping[str, Any] | None = None,
        withdrawn: Collection[str] = (),
    ) -> TableStore:
        """Return a snapshot for reading the state that :meth:`publish` would commit."""
        snapshot = copy.copy(self)
        retained = {
            name: table for name, table in self.tables.items() if name not in withdrawn
        }
        snapshot.tables, snapshot.notes = {**retained, **tables}, {
            **self.notes,
            **(notes or {}),
        }
        return snapshot

    def read(self, name: str) -> DataFrame:
        """Read a table with its stored schema, excluding hidden columns."""
        df = self.read_parts(name)
        return df.drop(*(column for column in df.columns if column.startswith("_")))

    def read_parts(
        self, name: str, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default), keeping hidden columns except ``_part``."""
        table = self._table(name)
        return self._scan(
            table if partitions is None else table.only_parts(partitions)
        ).drop(PART_COLUMN)

    def read_partitioned(self, name: str) -> DataFrame:
        """Read a table with all hidden columns. Filters on ``_part`` enable partition pruning."""
        table = self._table(name)
        folders_by_base = groupby(
            table.folders, key=lambda folder: folder.rpartition("/")[0]
        )
        scans = [
            self._scan(
                table._replace(folders=list(folders)),
                basePath=f"{self.root}/{base_folder}",
            )
            for base_folder, folders in folders_by_base
        ]
        return reduce(DataFrame.unionByName, scans) if scans else self._scan(table)

    def save(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically replace some tables and append to others in a single release."""
        self.publish(self.stage_all(replace, append), notes)

    def compact(
        self,
        name: str,
        num_folders: int | None = None,
        row_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact an unpartitioned table's latest ``num_folders`` (all by default) into one folder.

        ``row_filter`` may drop rows during the rewrite, such as superseded versions.
        """
        table = self._table(name)
        start_index = max(len(table.folders) - num_folders, 0) if num_folders else 0
        df = self._scan(table._replace(folders=table.folders[start_index:]))
        compacted = self.stage(name, row_filter(df) if row_filter else df)
        self.publish(
            {name: table._replace(folders=table.folders[:start_index]).plus(compacted)}
        )

    def stage(self, name: str, df: DataFrame) -> StoredTable:
        """Write ``df`` to a new data folder that is not visible to readers until published."""
        folder = f"data/{name}/{uuid.uuid4().hex}"
        path = f"{self.root}/{folder}"
        writer = df.write.options(**COMPACT_PARQUET)
        if PART_COLUMN not in df.columns:
            writer.parquet(path)
            return StoredTable(df.schema.jsonValue(), [folder])
        writer.partitionBy(PART_COLUMN).parquet(path)
        partitions = files.glob(self.spark, f"{path}/{PART_COLUMN}=*")
        return StoredTable(
            df.schema.jsonValue(), [f"{folder}/{entry.name}" for entry in partitions]
        )

    def stage_all(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
    ) -> dict[str, StoredTable]:
        """Stage several tables concurrently. Tables in ``append`` keep their existing rows."""
        dataframes = {**(replace or {}), **(append or {})}
        staged = run_concurrently(
            self.spark,
            {name: partial(self.stage, name, df) for name, df in dataframes.items()},
        )
        for name in append or {}:
            if name in self.tables:
                staged[name] = self.tables[name].plus(staged[name])
        return staged

    def publish(
        self,
        tables: Mapping[str, StoredTable],
        notes: Mapping[str, Any] | None = None,
        withdrawn: Collection[str] = (),
    ) -> None:
        """Commit staged tables and drop ``withdrawn`` ones, keeping all other tables and notes."""
        snapshot = self.preview(tables, notes, withdrawn)
        table_metadata = {
            name: table._asdict() for name, table in snapshot.tables.items()
        }
        manifest = {"tables": table_metadata, "notes": snapshot.notes}
        try:
            files.create_text_file(
                self.spark, self._release_path(self.release + 1), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise StoreError(
                f"Another job has changed {self.root} in the meantime"
            ) from error
        self.release, self.tables, self.notes = (
            self.release + 1,
            snapshot.tables,
            snapshot.notes,
        )

    def unused_folders(self) -> list[str]:
        """List data folders not in the current release: superseded data and uncommitted writes."""
        data_folders = files.glob(self.spark, f"{self.root}/data/*/*")
        partitions = files.glob(self.spark, f"{self.root}/data/*/*/{PART_COLUMN}=*")
        base_paths = {entry.path.removesuffix(f"/{entry.name}") for entry in partitions}
        used_suffixes = tuple(
            f"/{folder}" for table in self.tables.values() for folder in table.folders
        )
        candidates = (entry.path for entry in data_folders + partitions)
        return sorted(
            path
            for path in candidates
            if path not in base_paths and not path.endswith(used_suffixes)
        )

    def _table(self, name: str) -> StoredTable:
        if name not in self.tables:
            raise StoreError(f"{self.root} holds no table {name!r}")
        return self.tables[name]

    def _scan(self, table: StoredTable, **options: str) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        if not table.folders:
            return create_small_dataframe(self.spark, [], schema)
        paths = (f"{self.root}/{folder}" for folder in table.folders)
        return self.spark.read.options(**options).schema(schema).parquet(*paths)

    def _release_path(self, release: int) -> str:
        return f"{self._series}/{release:010d}.json"

    def _load(self, path: str) -> None:
        manifest = json.loads(files.read_text(self.spark, path))
        self.release = int(path.rsplit("/", 1)[-1].removesuffix(".json"))
        self.tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        self.notes = manifest["notes"]


def open_store(spark: SparkSession, root: str | None = None) -> TableStore:
    """The store at ``target``, or a new one in the cluster's shared folder."""
    return TableStore(spark, root or scratch_folder(spark, "store"))
