"""Versioned tables stored as numbered directories. Readers see only committed versions.

Writers never modify data that readers may be using. A failed write leaves a directory without a commit marker,
which the next attempt overwrites. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.checksums import require_same_contents
from tillhouse.operators.key_filter import KeyFilter
from tillhouse.sources import files
from tillhouse.sources.frames import create_local_dataframe
from tillhouse.sources.tables import SchemaConflictError, find_conflicting_columns

# Maps each source table to the ingest dates loaded from it, optionally with a checksum per date.
Deliveries = Mapping[str, Sequence[str] | Mapping[str, str]]

_VERSION, _COMPACTED = "version", "compacted"


@dataclass(frozen=True)
class VersionedTable:
    """Base class that handles version numbering, publishing and delivery metadata."""

    spark: SparkSession
    path: str
    schema: StructType
    table_format: str = "parquet"

    def versions(self) -> list[int]:
        """List the committed versions, oldest first."""
        return self._finished(_VERSION)

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return max(self.versions(), default=-1) + 1

    def deliveries(self) -> Deliveries:
        """Return the delivery metadata published with the latest version."""
        versions = self.versions()
        return self._deliveries_of(versions[-1]) if versions else {}

    def read_version(self, version: int) -> DataFrame:
        """Read the rows published in the given version."""
        if version not in self.versions():
            raise LookupError(f"{self.path} has no finished version {version}")
        return self._read([version])

    def publish(
        self,
        df: DataFrame,
        version: int | None = None,
        deliveries: Deliveries | None = None,
    ) -> int:
        """Write the given version, or the next one by default, and commit it together with `deliveries`."""
        version = self.next_version() if version is None else version
        self._write(df, self._folder(version), json.dumps(deliveries or {}))
        return version

    def copy_to(self, target: VersionedTable) -> None:
        """Copy every version and its delivery metadata to a new table of any format, then verify its contents."""
        versions = self.versions()
        for version in versions:
            target.publish(self._read([version]), version, self._deliveries_of(version))
        if versions:
            require_same_contents(
                self._read(versions), target._read(versions), target.path
            )

    @property
    def _file_format(self) -> str:
        """The storage format. Delta falls back to Parquet, as immutable versions need no transaction log."""
        return "parquet" if self.table_format == "delta" else self.table_format

    def _write(self, df: DataFrame, version_path: str, marker_text: str = "") -> None:
        df = df.select(*self.schema.names)
        marker_path = f"{version_path}/{files.FINISHED_MARKER}"
        if conflicts := find_conflicting_columns(df.schema, self.schema):
            raise SchemaConflictError(self.path, conflicts)
        if files.exists(self.spark, marker_path):
            raise FileExistsError(f"{version_path} is finished and cannot change")
        options = files.NO_SUCCESS_FILE | files.compression(self.spark)
        df.write.format(self._file_format).mode("overwrite").options(**options).save(
            version_path
        )
        files.write_text(self.spark, f"{marker_path}.draft", marker_text)
        files.move(self.spark, f"{marker_path}.draft", marker_path)

    def _read(self, versions: Sequence[int], prefix: str = _VERSION) -> DataFrame:
        if not versions:
            return create_local_dataframe(self.spark, self.schema)
        return self.spark.read.load(
            [self._folder(version, prefix) for version in versions],
            self._file_format,
            self.schema,
        )

    def _finished(self, prefix: str) -> list[int]:
        marker_paths = files.glob(
            self.spark, f"{self._folder('*', prefix)}/{files.FINISHED_MARKER}"
        )
        return sorted(
            int(files.get_path_name(marker_path, 1).partition("=")[2])
            for marker_path in marker_paths
        )

    def _deliveries_of(self, version: int) -> Deliveries:
        return json.loads(
            files.read_first_line(
                self.spark, f"{self._folder(version)}/{files.FINISHED_MARKER}"
            )
        )

    def _folder(self, version: int | str, prefix: str = _VERSION) -> str:
        return f"{self.path}/{prefix}={version}"


class VersionedSnapshotTable(VersionedTable):
    """A table in which each version is a full snapshot. Earlier versions remain readable."""

    def read(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        return self._read(self.versions()[-1:])


class VersionedAppendTable(VersionedTable):
    """A table in which each version appends rows atomically."""

    def read(self) -> DataFrame:
        """Read the rows of all committed versions."""
        return self._read(self.versions())


@dataclass(frozen=True)
class VersionedUpsertTable(VersionedTable):
    """A merge-on-read table. Each version stores only one batch's changes, so write cost scales with the batch.

    `merge` resolves the rows for a `key` across versions into the current ones. It must be commutative and
    associative, and must leave the rows of a single version unchanged.
    """

    key: str = field(kw_only=True)
    merge: Callable[[DataFrame], DataFrame] = field(kw_only=True)

    def read(self, near: KeyFilter | None = None) -> DataFrame:
        """Read the merged table, optionally restricted to rows that pass the `near` key filter.

        Only keys that changed since the last compaction are shuffled.
        """
        base_df, later_versions = self._base_and_later_versions()
        changes_df = self._read(later_versions)
        if near:
            return self._merged(near.touched(base_df.unionByName(changes_df)))
        if not later_versions:
            return base_df
        changed_keys = KeyFilter.of(changes_df, self.key)
        return changed_keys.untouched(base_df).unionByName(
            self._merged(changed_keys.touched(base_df).unionByName(changes_df))
        )

    def compact(self) -> None:
        """Write the merged table as the base for later reads. Existing versions and their numbers are unchanged."""
        _, later_versions = self._base_and_later_versions()
        if later_versions:
            self._write(self.read(), self._folder(later_versions[-1], _COMPACTED))

    def _base_and_later_versions(self) -> tuple[DataFrame, list[int]]:
        versions = self.versions()
        latest_compacted = self._finished(_COMPACTED)[-1:]
        if latest_compacted:
            return self._read(latest_compacted, _COMPACTED), [
                version for version in versions if version > latest_compacted[0]
            ]
        return self._read(versions[:1]), versions[1:]

    def _merged(self, df: DataFrame) -> DataFrame:
        return self.merge(df).select(*self.schema.names)
