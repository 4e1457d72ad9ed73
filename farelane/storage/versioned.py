"""A versioned Parquet table with atomic updates.

Overwriting partitions in place deletes the old rows before the new ones are committed, and appending can
pick up partial output from a killed run. Instead, each update is written to a new folder and committed by
a single rename of a small manifest listing the current folders. A job that fails before the commit leaves
the table unchanged. Files are never compacted or deleted.

    <path>/data/update=<version>-<random>/<column>=<value>/part-*.parquet
    <path>/versions/<version>-<batch>.json
"""

import json
from collections.abc import Collection
from dataclasses import dataclass, field
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelane.storage import files
from farelane.storage.scratch import materialize, scratch_scope


def partition_values(df: DataFrame, column: str) -> set[str]:
    """Return the distinct dates in a column, formatted as in partition folder names."""
    return {
        value
        for (value,) in df.select(column)
        .distinct()
        .select(F.col(column).cast("string"))
        .collect()
    }


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table, optionally partitioned by a non-null date or a string that needs no path escaping.

    An update may carry a ``batch_id``, which is committed together with its rows. A later update
    with the same ID is a no-op, which makes reruns idempotent.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None

    def has_batch(self, batch_id: str) -> bool:
        """Return whether an update with this batch ID has been committed."""
        return any(
            name.partition("-")[2] == f"{quote(batch_id, safe='')}.json"
            for name in self._manifests()
        )

    def partitions(self) -> set[str]:
        """Return the partition values in the current version."""
        return set(self._current()[1].values())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the given partitions."""
        selected_folders = [
            folder
            for folder, value in self._current()[1].items()
            if partitions is None or value in partitions
        ]
        reader = self.spark.read.schema(self.schema).options(
            **({"basePath": self._data} if selected_folders else {})
        )
        return reader.parquet(
            *(f"{self._data}/{folder}" for folder in selected_folders)
        ).select(*self._columns)

    def append(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Append rows, keeping all existing ones."""
        self.replace((), df, batch_id)

    @scratch_scope()
    def upsert(self, df: DataFrame, key: str) -> None:
        """Insert rows, replacing existing rows with the same key. Uses an anti join and rewrites the whole table."""
        updates_df = materialize(df)
        unchanged_df = self.read().join(updates_df, key, "left_anti")
        self.replace(
            self.partitions(), updates_df.unionByName(unchanged_df).hint("rebalance")
        )

    def replace(
        self,
        partitions: Collection[str],
        df: DataFrame,
        batch_id: str | None = None,
        kept: DataFrame | None = None,
    ) -> None:
        """Atomically drop the given partitions and add the rows of ``df``.

        ``kept`` holds existing rows to retain from those partitions. They are copied without a shuffle.
        """
        if batch_id is not None and self.has_batch(batch_id):
            return
        version, folders = self._current()
        update_folder = files.ManagedFolder(
            self.spark, self._data, f"update={version + 1}"
        )
        retained_folders = {
            folder: value
            for folder, value in folders.items()
            if value not in partitions
        }
        draft_path = f"{self._versions}/{update_folder.name}.draft"
        batch_suffix = "" if batch_id is None else f"-{quote(batch_id, safe='')}"
        files.write_text(
            self.spark,
            draft_path,
            json.dumps(retained_folders | self._write(df, kept, update_folder)),
        )
        files.publish(
            self.spark,
            draft_path,
            f"{self._versions}/{version + 1:010d}{batch_suffix}.json",
        )

    def stage(self, df: DataFrame) -> "StagedTable":
        """Write rows without committing them, so that an update can use them without recomputation."""
        update_folder = files.ManagedFolder(
            self.spark, self._data, f"update={self._current()[0] + 1}"
        )
        return StagedTable(
            self.spark,
            self.path,
            self.schema,
            self.partition_by,
            self._write(df, None, update_folder),
        )

    def superseded_folders(self) -> list[str]:
        """List data folders not referenced by the current version, for a retention policy to delete between runs."""
        active_folders = self._current()[1]
        update_names = files.list_names(self.spark, self._data)
        return [
            f"{self._data}/{folder}"
            for name in update_names
            for folder in self._folders_of(name)
            if folder not in active_folders
        ]

    @property
    def _data(self) -> str:
        return f"{self.path}/data"

    @property
    def _versions(self) -> str:
        return f"{self.path}/versions"

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _write(
        self, df: DataFrame, kept: DataFrame | None, update_folder: files.ManagedFolder
    ) -> dict[str, str]:
        partition_columns = [self.partition_by] if self.partition_by else []
        df = df.select(*self._columns)
        if partition_columns:
            df = df.hint("rebalance", *partition_columns)
        if kept is not None:
            df = df.union(kept.select(*self._columns))
        df.write.mode("append").partitionBy(*partition_columns).parquet(
            update_folder.path
        )
        return self._folders_of(update_folder.name)

    def _folders_of(self, update_name: str) -> dict[str, str]:
        """Map each data folder of an update to its partition value."""
        if self.partition_by is None:
            return {update_name: "all"}
        prefix = f"{self.partition_by}="
        names = files.list_names(self.spark, f"{self._data}/{update_name}")
        return {
            f"{update_name}/{name}": name.removeprefix(prefix)
            for name in names
            if name.startswith(prefix)
        }

    def _manifests(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self._versions)
            if name.endswith(".json")
        ]

    def _current(self) -> tuple[int, dict[str, str]]:
        """Return the latest version number and its mapping of data folders to partition values."""
        if not (manifest_names := self._manifests()):
            return 0, {}
        return int(manifest_names[-1][:10]), json.loads(
            files.read_text(self.spark, f"{self._versions}/{manifest_names[-1]}")
        )


@dataclass(frozen=True)
class StagedTable(VersionedTable):
    """A view of a table that includes its uncommitted ``staged`` folders.

    Valid for a single update, which commits every staged folder that it does not drop.
    """

    staged: dict[str, str] = field(default_factory=dict)

    def read_staged(self, partitions: Collection[str]) -> DataFrame:
        """Read only the staged rows of the given partitions."""
        staged_paths = [
            f"{self._data}/{folder}"
            for folder, value in self.staged.items()
            if value in partitions
        ]
        if not staged_paths:
            return self.read(()).limit(0)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self._data)
            .parquet(*staged_paths)
            .select(*self._columns)
        )

    def _current(self) -> tuple[int, dict[str, str]]:
        version, folders = super()._current()
        return version, folders | self.staged
