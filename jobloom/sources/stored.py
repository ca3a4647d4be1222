"""Versioned Parquet tables that jobs read, modify and write back.

Overwriting in place would delete data that a merge is still reading, and a failure would leave a partial table.
Each write therefore creates a new versioned snapshot, which becomes visible only once its commit marker is written.
A single writer is assumed. A long-running writer expires its own old snapshots; those from earlier runs are left to
the storage retention policy.
"""

import json
from collections.abc import Callable, Collection, Iterable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from jobloom.errors import InputError
from jobloom.operators.joins import fits_broadcast
from jobloom.sources import files
from jobloom.sources.outputs import create_small_dataframe

# Changes are stored as a delta snapshot until they exceed this fraction of the base snapshot's rows.
MAX_CHANGED_FRACTION = 0.2

_COMMIT_MARKER = "_COMMITTED"
_LAYOUT_FILE = "_LAYOUT"
_CHANGES_PREFIX = "changes-by-"
_OWN_SNAPSHOTS_TO_RETAIN = 3


class _Snapshots:
    """Manages the versioned snapshot directories of a table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._own: list[files.NewFolder] = []

    def _committed(self) -> list[str]:
        return [
            marker.split("/")[-2]
            for marker in files.glob(self.spark, f"{self.path}/v*/{_COMMIT_MARKER}")
        ]

    def snapshot(self) -> str | None:
        """Return the directory name of the latest committed snapshot, or None if there is none."""
        return max(self._committed(), default=None)

    def exists(self) -> bool:
        return self.snapshot() is not None

    def _begin(self, tag: str = "") -> files.NewFolder:
        # Uncommitted snapshots keep their version numbers, so a new snapshot never picks up their orphaned files.
        snapshot_paths = files.glob(self.spark, f"{self.path}/v*")
        version = (
            int(snapshot_paths[-1].rpartition("/v")[2].partition("_")[0]) + 1
            if snapshot_paths
            else 1
        )
        return files.NewFolder(
            self.spark, f"{self.path}/v{version:010d}" + (f"_{tag}" if tag else "")
        )

    def _commit(
        self, snapshot_dir: files.NewFolder, still_read: Collection[str] = ()
    ) -> None:
        files.write_text(self.spark, f"{snapshot_dir.path}/{_COMMIT_MARKER}", "")
        self._own.append(snapshot_dir)
        for old_snapshot in self._own[:-_OWN_SNAPSHOTS_TO_RETAIN]:
            if old_snapshot.path.rpartition("/")[2] not in still_read:
                self._own.remove(old_snapshot)
                old_snapshot.discard()


class StoredTable(_Snapshots):
    """The table at ``out_dir/tables/name``. Each snapshot is a full base or a cumulative delta on the latest base."""

    def __init__(self, spark: SparkSession, out_dir: str, name: str):
        super().__init__(spark, f"{out_dir}/tables/{name}")

    def tag(self) -> str:
        """Return the tag of the latest committed snapshot."""
        return (self.snapshot() or "").partition("_")[2]

    def _current(self) -> tuple[str, str | None]:
        """Return the names of the latest base snapshot and its latest delta snapshot, if any."""
        snapshots = self._committed()
        if not snapshots:
            raise InputError(f"There is no table in {self.path}")
        base = max(name for name in snapshots if _CHANGES_PREFIX not in name)
        return base, None if base == snapshots[-1] else snapshots[-1]

    def outdated(self) -> list[str]:
        """Return the paths of snapshots that new readers no longer need, for a retention policy to remove."""
        current = self._current()
        return [
            f"{self.path}/{name}" for name in self._committed() if name not in current
        ]

    def read(self, reader: DataFrameReader | None = None) -> DataFrame:
        reader, (base, delta) = reader or self.spark.read, self._current()
        base_df = reader.parquet(f"{self.path}/{base}")
        if delta is None:
            return base_df
        delta_df = reader.parquet(f"{self.path}/{delta}")
        key = delta.partition(_CHANGES_PREFIX)[2]
        # Safe to broadcast: the size of the keys was checked when the delta was written.
        return delta_df.unionByName(
            base_df.join(F.broadcast(delta_df.select(key)), key, "left_anti")
        )

    def _write(self, df: DataFrame, tag: str, still_read: Collection[str] = ()) -> str:
        snapshot_dir = self._begin(tag)
        df.write.mode("append").parquet(snapshot_dir.path)
        self._commit(snapshot_dir, still_read)
        return snapshot_dir.path

    def replace(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Overwrite the table with ``df`` and return the written data."""
        return self.spark.read.schema(df.schema).parquet(self._write(df, tag))

    def merge(
        self, df: DataFrame, merge_fn: Callable[..., DataFrame], *args
    ) -> DataFrame:
        """Overwrite the table with ``merge_fn(existing_df, df, *args)``, or write ``df`` if the table is new."""
        return self.replace(merge_fn(self.read(), df, *args) if self.exists() else df)

    def update(self, df: DataFrame, key: str) -> DataFrame:
        """Upsert ``df`` on ``key`` and return the updated table. ``df`` must already be materialized.

        Small change sets are written as a delta snapshot. Once the delta grows too large, the table is compacted.
        """
        if not self.exists():
            return self.replace(df)
        base, delta = self._current()
        base_df = self.spark.read.parquet(f"{self.path}/{base}")
        df = df.select(*base_df.columns)
        if delta:
            df = df.unionByName(
                self.spark.read.parquet(f"{self.path}/{delta}").join(
                    df, key, "left_anti"
                )
            )
        if df.count() > MAX_CHANGED_FRACTION * base_df.count() or not fits_broadcast(
            df.select(key)
        ):
            return self.replace(df.unionByName(base_df.join(df, key, "left_anti")))
        self._write(df, f"{_CHANGES_PREFIX}{key}", still_read=[base])
        return self.read()


class PartitionedTable(_Snapshots):
    """A table whose writes touch only the affected partitions and still commit atomically.

    ``partition_col`` holds integers, such as an hour index. Each snapshot's manifest lists the directories of every
    partition, so an old snapshot may still be referenced and must not be expired by age.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_col: str):
        super().__init__(spark, path)
        self._schema, self._column = schema, partition_col

    def _layout(self) -> dict:
        if snapshot := self.snapshot():
            return json.loads(
                files.read_text(self.spark, f"{self.path}/{snapshot}/{_LAYOUT_FILE}")
            )
        return {"folders": {}, "appended": []}

    def appended(self) -> list[int]:
        """Return the partitions that have been appended to since they were last overwritten."""
        return list(map(int, self._layout()["appended"]))

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the given partitions (all by default), without the partition column."""
        dirs = self._layout()["folders"]
        selected = dirs if partitions is None else map(str, partitions)
        paths = [
            f"{self.path}/{rel_path}"
            for partition in selected
            for rel_path in dirs.get(partition, ())
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], self._schema)
        return self.spark.read.schema(self._schema).parquet(*paths)

    def write(self, df: DataFrame, append: bool = False) -> None:
        """Overwrite the partitions present in ``df``, or append to them if ``append`` is set."""
        manifest, snapshot = self._layout(), self._begin()
        df.write.parquet(snapshot.path, "append", self._column)
        dirs, written = manifest["folders"], set()
        for path in files.glob(self.spark, f"{snapshot.path}/{self._column}=*"):
            written.add(partition := path.rpartition("=")[2])
            dirs[partition] = [
                *(dirs.get(partition, ()) if append else ()),
                "/".join(path.split("/")[-2:]),
            ]
        appended = (
            {*manifest["appended"], *written}
            if append
            else {*manifest["appended"]} - written
        )
        manifest["appended"] = sorted(appended)
        files.write_text(
            self.spark, f"{snapshot.path}/{_LAYOUT_FILE}", json.dumps(manifest)
        )
        self._commit(
            snapshot,
            {
                rel_path.partition("/")[0]
                for rel_paths in dirs.values()
                for rel_path in rel_paths
            },
        )
