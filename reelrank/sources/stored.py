"""Fault-tolerant outputs with atomic commits.

Each write goes to its own folder and is committed only once that folder has a success marker.
Readers therefore see either the previous output or the new one, never a mix, and recovery requires
no deletes. ``superseded`` lists the folders a retention job may remove once no reader uses them.
"""

import math
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import LongType, StructField, StructType

from reelrank import filesystem
from reelrank.sizing import (
    RowsPerTask,
    preaggregate_batches,
    never_broadcast,
    make_id_filter,
)
from reelrank.workspace import materialize, temporary_scratch

_FINISHED = "_SUCCESS"
_HISTORY = "_history"
_VERSION_FOLDER = re.compile(r"v([0-9]{10})-[0-9a-f]{8}")
_MOST_BROADCAST_KEYS = 500_000

# A task that joins, groups or sorts by key holds all its rows, so size it by row count. Spark
# would size it by compressed bytes, which can put many millions of rows in one task.
MERGED_PER_TASK = RowsPerTask(fewest=50_000, most=1_000_000)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a success marker."""
    return filesystem.exists(spark, f"{folder}/{_FINISHED}")


def replace_folder(
    spark: SparkSession, path: str, write: Callable[[str], object]
) -> None:
    """Call ``write`` on a staging folder, then replace ``path`` with that folder.

    Use this for outputs that other tools read from a fixed path. Previous outputs and interrupted
    writes are kept in a sibling ``_history`` folder, which Spark's readers ignore.
    """
    parent, name = posixpath.split(path.rstrip("/"))
    staging_path = posixpath.join(parent, _HISTORY, f"{name}-{uuid.uuid4().hex[:8]}")
    write(staging_path)
    filesystem.touch(spark, f"{staging_path}/{_FINISHED}")
    if filesystem.exists(spark, path):
        filesystem.move(spark, path, f"{staging_path}-before")
    filesystem.move(spark, staging_path, path)


class Version(NamedTuple):
    number: int
    path: str


class VersionedFolder:
    """Numbered versions of a single output, in any file format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def finished(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for version in self._attempts():
            if is_write_complete(self.spark, version.path):
                yield version

    def latest(self, before: float = math.inf) -> Version | None:
        """Return the latest committed version numbered below ``before``, if any."""
        return next(
            (version for version in self.finished() if version.number < before), None
        )

    def superseded(self, before: float | None = None) -> list[str]:
        """List folders, committed or not, older than version ``before`` (default: the latest)."""
        if before is None:
            before = latest.number if (latest := self.latest()) else 0
        return [version.path for version in self._attempts() if version.number < before]

    def publish(
        self, write: Callable[[str], object], version_number: int | None = None
    ) -> str:
        """Call ``write`` on a new version folder, commit it and return its path."""
        if version_number is None:
            version_number = next((last.number + 1 for last in self._attempts()), 0)
        target = f"{self.path}/v{version_number:010d}-{uuid.uuid4().hex[:8]}"
        write(target)
        filesystem.touch(self.spark, f"{target}/{_FINISHED}")
        return target

    def ensure(self, write: Callable[[str], object]) -> str:
        """Return the latest committed version's path, calling ``write`` only if there is none."""
        latest = self.latest()
        return latest.path if latest else self.publish(write)

    def _attempts(self) -> Iterator[Version]:
        for name in reversed(filesystem.list_names(self.spark, self.path)):
            if match := _VERSION_FOLDER.fullmatch(name):
                yield Version(int(match[1]), f"{self.path}/{name}")


class StoredTable:
    """A merge-on-read Parquet table made of its latest snapshot and the deltas written since.

    With ``keys``, which must be non-null, a new row replaces the stored row with the same key, so
    an upsert writes only the changes. After ``compact_after`` deltas, the next write compacts the
    table into a snapshot, which bounds the number of folders a reader has to merge. Snapshots are
    sorted by key to allow data skipping on lookups. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        compact_after: int = 32,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.compact_after = compact_after
        self._snapshots = VersionedFolder(spark, f"{path}/snapshots")
        self._additions = VersionedFolder(spark, f"{path}/additions")

    def version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return _latest_version_number(self._current())

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame.

        ``key_filter`` may filter rows by key; it is applied to the scans, before versions are
        merged. While the deltas are small, only they are shuffled to find the latest row per key.
        """
        versions = self._current()
        if len(versions) <= 1 or not self.keys:
            return key_filter(self._scan(versions)).select(*self.schema.names)
        deltas = self._scan(versions[:-1])
        updates = key_filter(deltas)
        base = key_filter(self._scan(versions[-1:]))
        if deltas.count() <= _MOST_BROADCAST_KEYS:
            updated_keys = updates.select(*self.keys).hint("broadcast")
        else:
            updates = updates.repartition(self._tasks_to_merge(), *self.keys)
            updated_keys = never_broadcast(updates)
        unchanged = base.join(updated_keys, self.keys, "left_anti").select(
            *self.schema.names
        )
        return unchanged.unionByName(self._newest(updates))

    def look_up(self, lookup_df: DataFrame, n_keys: int) -> DataFrame:
        """Return rows matching the ``n_keys`` given keys, whose first column must be an integer."""
        keys = lookup_df.select(*self.keys)
        if n_keys <= _MOST_BROADCAST_KEYS:
            id_filter, keys = make_id_filter(keys, self.keys[0]), keys.hint("broadcast")
            return self.read(
                lambda df: id_filter(df).join(keys, self.keys, "left_semi")
            )
        n_tasks = self._tasks_to_merge(n_keys)
        keys = never_broadcast(
            preaggregate_batches(keys, self.keys).repartition(n_tasks, *self.keys)
        )
        return self.read(lambda df: df.join(keys, self.keys, "left_semi"))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._write_snapshot(df, self.version() + 1)

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df``, or upsert it if the table has keys.

        An already committed ``batch_id`` is ignored, so replaying a streaming batch is idempotent.
        """
        versions = self._current()
        version_number = (
            _latest_version_number(versions) + 1 if batch_id is None else batch_id
        )
        if version_number <= _latest_version_number(versions):
            return
        delta = self._stamp(df, version_number)
        if len(versions) < self.compact_after:
            self._additions.publish(delta.write.parquet, version_number)
        elif not self.keys:
            self._write_snapshot(
                self._scan(versions).unionByName(delta), version_number
            )
        else:
            with temporary_scratch(self.spark):
                delta = materialize(delta)
                partitioning = self._tasks_to_merge(delta.count()), *self.keys
                combined = (
                    self._scan(versions)
                    .unionByName(delta)
                    .repartitionByRange(*partitioning)
                )
                self._write_snapshot(self._newest(combined), version_number)

    def superseded(self) -> list[str]:
        """List the folders superseded by the latest snapshot."""
        snapshot = self._snapshots.latest()
        before = snapshot.number if snapshot else 0
        return self._snapshots.superseded(before) + self._additions.superseded(before)

    def _tasks_to_merge(self, n_rows: int = 0) -> int:
        """Return a task count that bounds rows per task for the table plus ``n_rows`` more rows.

        Only one side of a join needs this partitioning; Spark shuffles the other to match.
        """
        return MERGED_PER_TASK.tasks_for(
            self.spark, self._scan(self._current()).count() + n_rows
        )

    def _write_snapshot(self, df: DataFrame, version_number: int) -> None:
        df = self._stamp(df, version_number)
        sorted_df = df.orderBy(*self.keys) if self.keys else df
        self._snapshots.publish(sorted_df.write.parquet, version_number)

    def _current(self) -> list[Version]:
        snapshot = self._snapshots.latest()
        if snapshot is None:
            return list(self._additions.finished())
        deltas = takewhile(
            lambda delta: delta.number > snapshot.number, self._additions.finished()
        )
        return [*deltas, snapshot]

    def _scan(self, versions: list[Version]) -> DataFrame:
        schema = StructType([*self.schema, StructField("_version", LongType())])
        if not versions:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(version.path for version in versions)
        )

    def _stamp(self, df: DataFrame, version_number: int) -> DataFrame:
        return df.select(
            *self.schema.names, lit(version_number).cast("bigint").alias("_version")
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        if self.keys:
            value_columns = [
                name for name in self.schema.names if name not in self.keys
            ]
            latest_values = (
                max_by(name, "_version").alias(name) for name in value_columns
            )
            df = df.groupBy(*self.keys).agg(*latest_values)
        return df.select(*self.schema.names)


def _latest_version_number(versions_desc: list[Version]) -> int:
    return versions_desc[0].number if versions_desc else -1
