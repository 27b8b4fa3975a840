"""Versioned keyed tables, stored as full snapshots when small and as incremental changes when large."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from signalmill.sources.storage import OutputFolder
from signalmill.sources.tables import empty_table

# A retried batch needs the previous version; older versions are retained so slow readers can finish.
KEPT_VERSIONS = 20
# Compact a change table into a full snapshot after this many versions, to bound the number of files per read.
CHANGES_PER_FOLD = 60


class SnapshotTable:
    """A table with snapshot isolation: readers see one complete version, even while the next is being written."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._schema = schema
        self._folder = OutputFolder(spark, path)

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return sorted(map(int, self._folder.finished_writes()))

    def next_version(self) -> int:
        """Return the next version number, starting at 0."""
        return max(self.versions(), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or the latest below ``before``. Return an empty DataFrame if there is none."""
        committed = self._folder.finished_writes()
        candidates = [
            version for version in committed if before is None or int(version) < before
        ]
        if not candidates:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            self._folder.path_of(committed[max(candidates, key=int)])
        )

    def write(self, rows: DataFrame, version: int) -> None:
        """Write a snapshot. Existing versions are not overwritten, so batch retries are idempotent."""
        self._folder.write_once(str(version), rows.write.parquet)
        for expired_version in self.versions()[:-KEPT_VERSIONS]:
            self._folder.release(str(expired_version))


class ChangeTable:
    """A merge-on-read table that stores only each version's changes, so write cost scales with batch size.

    ``merge`` reduces rows from multiple versions to the resulting table state, preserving the schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._schema = schema
        self._merge = merge
        self._changes = OutputFolder(spark, f"{path}/changes")
        self._folds = OutputFolder(spark, f"{path}/folds")

    def versions(self) -> list[int]:
        """Return the versions with stored changes in ascending order."""
        return sorted(map(int, self._changes.finished_writes()))

    def next_version(self) -> int:
        """Return the next version number, starting at 0."""
        return max(self.versions(), default=-1) + 1

    def unmerged(self, before: int | None = None) -> DataFrame:
        """Return the unmerged rows of the latest version below ``before``, so callers can filter by key first."""
        snapshots, paths = (
            self._paths(folder, before) for folder in (self._folds, self._changes)
        )
        if snapshots:
            paths = {
                version: path
                for version, path in paths.items()
                if version > max(snapshots)
            }
            paths[max(snapshots)] = snapshots[max(snapshots)]
        if not paths:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths.values())

    def read(self) -> DataFrame:
        """Return the merged table as of its latest version."""
        return self._merge(self.unmerged())

    def write(self, changes_df: DataFrame, version: int) -> None:
        """Write a version's changes. Existing versions are not overwritten, so batch retries are idempotent."""
        self._changes.write_once(str(version), changes_df.write.parquet)
        versions = self.versions()
        snapshots = sorted(map(int, self._folds.finished_writes()))
        compacted_versions = [v for v in versions if snapshots and v <= snapshots[-1]]
        if len(versions) - len(compacted_versions) >= CHANGES_PER_FOLD:
            self._folds.write_once(
                str(version), self._merge(self.unmerged(version + 1)).write.parquet
            )
            # Retain the previous snapshot and the changes after it for batch retries and slow readers.
            for expired_version in snapshots[:-1]:
                self._folds.release(str(expired_version))
            for expired_version in compacted_versions:
                self._changes.release(str(expired_version))

    @staticmethod
    def _paths(folder: OutputFolder, before: int | None) -> dict[int, str]:
        committed = {
            int(version): folder.path_of(files)
            for version, files in folder.finished_writes().items()
        }
        return {
            version: path
            for version, path in committed.items()
            if before is None or version < before
        }
