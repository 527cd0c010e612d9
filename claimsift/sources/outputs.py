"""Versioned job outputs that tolerate reruns and interrupted jobs.

Data is never modified in place or deleted. Each write goes to a new ``version=N`` directory and becomes visible only
once its commit marker exists in ``_commits``, so a job that fails mid-write leaves the earlier data readable.
Only one job may write to a table at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from claimsift.errors import NotFoundError
from claimsift.functions.frames import create_small_dataframe
from claimsift.operators.claims import merge_claim_states
from claimsift.scratch import new_scratch_location
from claimsift.sources.filesystem import Location

log = logging.getLogger(__name__)

FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
    "text": {},
}

# Overrides for output tables that aren't plain, unpartitioned Parquet.
TABLE_LAYOUTS = {
    "drift_log": {"file_format": "csv"},
    "evaluation_report": {"file_format": "text"},
    "exported_files": {"file_format": "text", "partition_by": ["file_name"]},
    "scored_rows": {"partition_by": ["batch_date"]},
    "explanations": {"partition_by": ["batch_date"]},
    "streamed_scores": {"partition_by": ["batch_date"]},
    "rows_by_tier": {"partition_by": ["tier"]},
    "claim_states": {"merge": merge_claim_states},
}

# Jobs that write to a table repeatedly compact it to at most this many live versions.
MAX_LIVE_VERSIONS = 8

# Label prefix for a compacted version, which supersedes the earlier versions from the given number onward.
_COMPACTED_FROM_PREFIX = "folded-from-"


class Commit(NamedTuple):
    """A committed version. ``mode`` says whether it overwrites, appends to or partially replaces earlier versions."""

    version: int
    mode: str
    label: str

    @property
    def note_name(self) -> str:
        return f"{self.version:09d}.{self.mode}.{self.label}.json"


class VersionedFolder:
    """A directory of numbered versions. Only committed versions are visible to readers."""

    def __init__(self, location: Location):
        self.location = location
        self._notes = location / "_commits"

    def commits(self) -> list[Commit]:
        name_parts = (
            name.split(".") for name in self._notes.names() if name[0].isdigit()
        )
        return [
            Commit(int(version), mode, label) for version, mode, label, _ in name_parts
        ]

    def exists(self) -> bool:
        return bool(self.commits())

    def folder(self, version: int) -> Location:
        return self.location / f"version={version}"

    def next_version(self) -> int:
        """Return the highest version plus one, counting uncommitted versions left by interrupted jobs."""
        version_dirs = (
            name for name in self.location.names() if name.startswith("version=")
        )
        return (
            max(
                (int(name.removeprefix("version=")) for name in version_dirs), default=0
            )
            + 1
        )

    def commit(
        self,
        version: int,
        mode: str = "overwrite",
        label: str = "run",
        note: str = "{}",
    ) -> None:
        """Publish a fully written version by writing its commit marker."""
        self._notes.write_note(Commit(version, mode, label).note_name, note)
        log.info("Saved %s", self.folder(version))


class OutputTable(VersionedFolder):
    """A versioned table. Every write returns a DataFrame that reads back the written rows.

    ``once_as`` is an idempotency key: repeating a write with the same label is a no-op. ``merge``, if given, combines
    rows with the same key across versions, so an upsert only needs an append (merge-on-read).
    """

    def __init__(
        self,
        location: Location,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(location)
        self.file_format = file_format
        self.partition_by = partition_by
        self._merge = merge
        self._replaced_keys = location / "_replaced"

    def overwrite(self, df: DataFrame, once_as: str | None = None) -> DataFrame:
        """Overwrite the table with ``df``."""
        return self._save(df, "overwrite", once_as)

    def append(self, df: DataFrame, once_as: str | None = None) -> DataFrame:
        """Append ``df`` to the table."""
        return self._save(df, "append", once_as)

    def replace(
        self,
        df: DataFrame,
        keys: Sequence[str],
        covering: DataFrame | None = None,
        once_as: str | None = None,
    ) -> DataFrame:
        """Upsert ``df``, replacing all stored rows with matching ``keys``.

        If given, ``covering`` supplies the key values to replace, for writes that may leave a key with no rows: a
        corrected batch must have its quarantined rows removed. Every call on a table must use the same key columns.
        """

        def get_replaced_keys(written_df: DataFrame) -> DataFrame:
            return (written_df if covering is None else covering).select(*keys)

        return self._save(
            df, "replace" if self.exists() else "overwrite", once_as, get_replaced_keys
        )

    def has_label(self, label: str) -> bool:
        return any(commit.label == label for commit in self.commits())

    def read(self, schema_if_missing: str | None = None) -> DataFrame:
        """Read the current snapshot. If ``schema_if_missing`` is given, a table with no commits reads as empty."""
        if live_commits := self.live_commits():
            return self._read(live_commits)
        if schema_if_missing:
            return create_small_dataframe(self.location.spark, [], schema_if_missing)
        raise NotFoundError(f"Nothing has been saved in {self.location}")

    def compact(self, max_versions: int = 1) -> None:
        """Compact the newest versions into one if over ``max_versions`` are live, leaving their directories unused.

        Compaction extends back to an older version only if it is no larger than all later versions combined, so a job
        that compacts after every write rarely rewrites its large, old versions.
        """
        live_commits = self.live_commits()
        if len(live_commits) <= max_versions:
            return
        sizes = [self.folder(commit.version).size() for commit in live_commits]
        start_index = next(
            i
            for i in range(max_versions)
            if i == max_versions - 1 or sizes[i] <= sum(sizes[i + 1 :])
        )
        to_compact = live_commits[start_index:]
        replace_versions = [
            commit.version for commit in to_compact if commit.mode == "replace"
        ]
        mode = (
            "overwrite"
            if start_index == 0
            else "replace" if replace_versions else "append"
        )
        label = f"{_COMPACTED_FROM_PREFIX}{to_compact[0].version}"
        self._save(
            self._read(to_compact),
            mode,
            label,
            lambda _: self._keys_replaced_by(replace_versions).drop("version"),
        )

    def live_commits(self) -> list[Commit]:
        """Return the commits that make up the current snapshot."""
        live = []
        for commit in self.commits():
            if commit.mode == "overwrite":
                live = []
            elif commit.label.startswith(_COMPACTED_FROM_PREFIX):
                live = [
                    earlier
                    for earlier in live
                    if earlier.version
                    < int(commit.label.removeprefix(_COMPACTED_FROM_PREFIX))
                ]
            live.append(commit)
        return live

    def _save(
        self,
        df: DataFrame,
        mode: str,
        label: str | None,
        get_replaced_keys: Callable | None = None,
    ) -> DataFrame:
        existing_version = next(
            (commit.version for commit in self.commits() if commit.label == label), None
        )
        version = existing_version or self._write(df)
        written_df = self._scan([version], df.schema).drop("version")
        if not existing_version:
            if mode == "replace":
                get_replaced_keys(written_df).distinct().write.parquet(
                    (self._replaced_keys / f"version={version}").path
                )
            self.commit(version, mode, label or "run", df.schema.json())
        return written_df

    def _read(self, commits: list[Commit]) -> DataFrame:
        schema = StructType.fromJson(
            json.loads(self._notes.read_note(commits[-1].note_name))
        )
        df = self._scan([commit.version for commit in commits], schema)
        replace_versions = [
            commit.version for commit in commits if commit.mode == "replace"
        ]
        current_df = (
            self._without_replaced(df, replace_versions) if replace_versions else df
        ).drop("version")
        return (
            self._merge(current_df) if self._merge and len(commits) > 1 else current_df
        )

    def _write(self, df: DataFrame) -> int:
        version = self.next_version()
        writer = df.write.format(self.file_format).options(
            **FORMAT_OPTIONS[self.file_format]
        )
        writer.partitionBy(*self.partition_by).save(self.folder(version).path)
        return version

    def _scan(self, versions: list[int], schema: StructType) -> DataFrame:
        reader = self.location.spark.read.format(self.file_format)
        reader = reader.options(
            basePath=self.location.path, **FORMAT_OPTIONS[self.file_format]
        )
        reader = reader.schema(
            StructType([*schema.fields, StructField("version", IntegerType())])
        )
        return reader.load(
            [self.folder(version).path for version in versions]
        ).selectExpr(*schema.names, "version")

    def _keys_replaced_by(self, versions: list[int]) -> DataFrame:
        paths = [
            (self._replaced_keys / f"version={version}").path for version in versions
        ]
        return self.location.spark.read.option(
            "basePath", self._replaced_keys.path
        ).parquet(*paths)

    def _without_replaced(self, df: DataFrame, versions: list[int]) -> DataFrame:
        replaced_keys = self._keys_replaced_by(versions)
        key_conditions = [
            df[key].eqNullSafe(replaced_keys[key])
            for key in replaced_keys.columns
            if key != "version"
        ]
        return df.join(
            replaced_keys,
            [*key_conditions, df["version"] < replaced_keys["version"]],
            "left_anti",
        )


class Outputs:
    """A job's output directory. Defaults to a scratch directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, path=None):
        self.spark = spark
        self.location = Location(spark, path) if path else new_scratch_location(spark)

    def table(self, name: str) -> OutputTable:
        return OutputTable(self.location / name, **TABLE_LAYOUTS.get(name, {}))

    def versions(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.location / name)
