"""A versioned, merge-on-read table that supports upserts without rewriting unchanged rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from touchline.errors import SourceError
from touchline.sources import files
from touchline.sources.schemas import BOOLEAN, LONG
from touchline.sources.tables import create_small_dataframe

REMOVED = "is_removed"

# Every `SNAPSHOT_EVERY` versions, compact pending changes into a snapshot if they reach a fraction of the table size.
# Small batches therefore never trigger a rewrite of a large table, unless too many version directories accumulate.
SNAPSHOT_EVERY = 16
_SNAPSHOT_AT_SHARE = 0.25
_MOST_PENDING_VERSIONS = 1024

# Retain the previous snapshot for readers that started before the latest one was written.
_KEPT_SNAPSHOTS = 2


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as one directory of changes per version, resolved to the latest row per `key` on read.

    A version is visible only once its commit marker exists, so a failed write leaves the previous version readable.
    Commits are idempotent: replaying the latest version, as a restarted stream does, is a no-op. With an empty `key`
    the table is append-only. Concurrent writers are not supported.

    A writer deletes its own directories once two later snapshots cover them, which bounds their number for a running
    stream. Directories from earlier runs are never deleted. The `indexed` columns get Bloom filters, so point
    lookups skip most row groups.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    indexed: Sequence[str] = ()
    _own_folders: list[tuple[str, int]] = field(
        default_factory=list, init=False, compare=False
    )

    def versions(self) -> list[int]:
        return self._marked("changes")

    def is_committed(self, version: int) -> bool:
        """Return whether `version` is already committed. Only the latest can be replayed; older versions raise."""
        latest_version = max(self.versions(), default=-1)
        if version < latest_version:
            raise SourceError(
                f"{self.path} is at version {latest_version}, past {version}; was a checkpoint lost?"
            )
        return version == latest_version

    def commit(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Commit changes (at most one row per key) as the given or next version. `is_removed` marks tombstones."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        elif self.is_committed(version):
            return
        if REMOVED not in changes_df.columns:
            changes_df = changes_df.withColumn(REMOVED, F.lit(False))
        self._write("changes", version, changes_df)
        if self._needs_snapshot():
            self._write(
                "snapshots", version, self.read().withColumn(REMOVED, F.lit(False))
            )
            self._expire()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version `before` if that has not expired."""
        if before is not None and files.exists(self.spark, f"{self.path}/_expired"):
            if before <= self._marked("snapshots")[-_KEPT_SNAPSHOTS]:
                raise SourceError(
                    f"What {self.path} held before version {before} has expired"
                )
        if not self._marked("changes", before):
            return create_small_dataframe(self.spark, [], self.schema)
        kind, base_version, pending_versions = self._base_and_pending(before)
        df = self._scan(kind, [base_version])
        if pending_versions and self.key:
            df = df.join(
                self._scan("changes", pending_versions), list(self.key), "left_anti"
            )
        if pending_versions:
            df = df.unionByName(self._newest(pending_versions))
        return df.filter(f"NOT {REMOVED}").select(*self.schema.names)

    def read_version(self, *versions: int) -> DataFrame:
        """Read the rows upserted by the given committed versions, keeping the latest per key and excluding deletes."""
        return (
            self._newest(versions).filter(f"NOT {REMOVED}").select(*self.schema.names)
        )

    def _newest(self, versions: Sequence[int]) -> DataFrame:
        changes_df = self._scan("changes", versions)
        if len(versions) == 1 or not self.key:
            return changes_df
        version_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("version"))
        )
        return changes_df.withColumn("age", version_rank).filter("age = 1").drop("age")

    def _base_and_pending(
        self, before: int | None = None
    ) -> tuple[str, int, list[int]]:
        """Return the kind and version of the base (latest snapshot, else first commit), and all later versions."""
        versions = self._marked("changes", before)
        snapshots = self._marked("snapshots", before)
        kind, base_version = (
            ("snapshots", snapshots[-1]) if snapshots else ("changes", versions[0])
        )
        return (
            kind,
            base_version,
            [version for version in versions if version > base_version],
        )

    def _needs_snapshot(self) -> bool:
        kind, base_version, pending_versions = self._base_and_pending()
        if not pending_versions or len(pending_versions) % SNAPSHOT_EVERY:
            return False
        pending_bytes = sum(
            files.size_in_bytes(self.spark, self._folder("changes", v))
            for v in pending_versions
        )
        threshold_bytes = _SNAPSHOT_AT_SHARE * files.size_in_bytes(
            self.spark, self._folder(kind, base_version)
        )
        return (
            pending_bytes >= threshold_bytes
            or len(pending_versions) >= _MOST_PENDING_VERSIONS
        )

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}/version={version}"

    def _marked(self, kind: str, before: int | None = None) -> list[int]:
        committed_versions = map(
            int, files.list_names(self.spark, f"{self.path}/{kind}/_complete")
        )
        return sorted(
            version
            for version in committed_versions
            if before is None or version < before
        )

    def _marker(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}/_complete/{version}"

    def _write(self, kind: str, version: int, rows: DataFrame) -> None:
        bloom_filter_options = {
            f"parquet.bloom.filter.enabled#{column}": True for column in self.indexed
        }
        writer = rows.select(*self.schema.names, REMOVED).write.option(
            "parquet.bloom.filter.adaptive.enabled", True
        )
        writer.options(**bloom_filter_options).parquet(
            self._folder(kind, version), mode="overwrite"
        )
        self._own_folders.append((kind, version))
        files.touch(self.spark, self._marker(kind, version))

    def _expire(self) -> None:
        snapshots = self._marked("snapshots")
        if len(snapshots) <= _KEPT_SNAPSHOTS:
            return
        files.touch(self.spark, f"{self.path}/_expired")
        while self._own_folders[0][1] < snapshots[-_KEPT_SNAPSHOTS]:
            expired_entry = self._own_folders.pop(0)
            for location in (
                self._marker(*expired_entry),
                self._folder(*expired_entry),
            ):
                file_system, path = files.hadoop_path(self.spark, location)
                file_system.delete(path, True)

    def _scan(self, kind: str, versions: Sequence[int]) -> DataFrame:
        schema = StructType(
            [
                *self.schema.fields,
                StructField(REMOVED, BOOLEAN),
                StructField("version", LONG),
            ]
        )
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{kind}"
        )
        return reader.parquet(*(self._folder(kind, version) for version in versions))
