"""Atomic publishing of a job's output.

A job writes into new folders and then commits a release: one numbered JSON manifest that lists the
current paths of every table::

    warehouse/
        _releases/00000002.json
        00000001-5f1c0a9e/dim_customer/part-....parquet
        00000002-c27d41b3/dim_customer/part-....parquet

Readers use the latest release, so they see all tables change together, and an interrupted run has
no visible effect. A table folder never mixes two versions of its data, and a release's files are
never overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from dockline.errors import ConcurrentPublishError, DocklineError, MissingInputError
from dockline.functions.expressions import comma_separated, named_columns
from dockline.operators.joins import join_on, semi_join_batch
from dockline.session import run_concurrently
from dockline.sources import files

SMALL_PART_BYTES = 64 * 1024 * 1024
# The key in ``notes`` that marks a release as published by a streaming job.
BATCH_ID = "batch_id"

# Glob for the top-level folders a draft writes to: the release number, a dash and a random suffix.
_PART = "[0-9]" * 8 + "-*"


@dataclass(frozen=True)
class ReleaseEntry:
    """The manifest entry for one table, model or report. Paths inside the output folder are relative to it.

    ``folders_by`` lists the table's partition columns, used for partition pruning. ``files_by`` lists
    columns whose distinct values are written to separate files, for upserts on those columns.
    """

    paths: Sequence[str] = ()
    schema: str | None = None
    folders_by: Sequence[str] = ()
    files_by: Sequence[str] = ()


@dataclass
class Release:
    """A snapshot of an output folder. Number 0 means nothing has been published yet."""

    spark: SparkSession
    folder: str
    number: int = 0
    entries: dict[str, ReleaseEntry] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.entries

    @property
    def name(self) -> str:
        """The path of the JSON manifest, which uniquely identifies this release."""
        return _release_file(self.folder, self.number)

    def paths(self, name: str) -> list[str]:
        """Return the folders and files that make up ``name``."""
        if name not in self:
            raise MissingInputError(
                f"Nothing named {name} has been published in {self.folder}."
            )
        return [
            path if ":/" in path else f"{self.folder}/{path}"
            for path in self.entries[name].paths
        ]

    def read(self, name: str) -> DataFrame:
        """Read the Parquet table ``name``."""
        paths = self.paths(name)
        if not self.entries[name].schema:
            raise DocklineError(
                f"{name} is not a table. It lies at {comma_separated(paths)}."
            )
        return self._scan(name, paths)

    def draft(self, keep: bool = True, *, by_stream: bool = False) -> Draft:
        """Start the next release, inheriting this release's entries unless ``keep`` is False.

        A folder maintained by a stream requires ``by_stream``, since other jobs would corrupt the state in its tables.
        """
        if BATCH_ID in self.notes and not by_stream:
            raise DocklineError(
                f"{self.folder} is maintained by a stream. Send it the rows, or work on a clone."
            )
        return Draft(
            self.spark, self.folder, self.number + 1, dict(self.entries) if keep else {}
        )

    def superseded(self) -> list[str]:
        """List folders from earlier runs that this release doesn't reference, for a retention job to remove."""
        referenced = {
            path.partition("/")[0]
            for entry in self.entries.values()
            for path in entry.paths
        }
        existing = {
            path.rpartition("/")[2]
            for path in files.glob_paths(self.spark, f"{self.folder}/{_PART}")
        }
        return [
            f"{self.folder}/{part}"
            for part in sorted(existing - referenced)
            if int(part[:8]) <= self.number
        ]

    def _scan(self, name: str, paths: Sequence[str]) -> DataFrame:
        entry = self.entries[name]
        return self.spark.read.schema(entry.schema).parquet(
            *paths, recursiveFileLookup=not entry.folders_by
        )


class Draft(Release):
    """An uncommitted release. It reads its own writes; other readers see them only after ``publish``."""

    def link(self, name: str, paths: Sequence[str], **entry_fields: Any) -> None:
        """Point ``name`` at existing files. ``entry_fields`` override fields of its ``ReleaseEntry``."""
        relative_paths = [path.removeprefix(f"{self.folder}/") for path in paths]
        self.entries[name] = replace(
            self.entries.get(name, ReleaseEntry()), paths=relative_paths, **entry_fields
        )

    def reserve(self, name: str, suffix: str = "") -> str:
        """Register and return an unused path for the caller to write ``name`` to, such as a model or JSON report."""
        path = self._unused_path(name) + suffix
        self.link(name, [path])
        return path

    def write(
        self,
        name: str,
        df: DataFrame,
        folders_by: Sequence[str] = (),
        files_by: Sequence[str] = (),
    ) -> None:
        """Create or replace the table ``name`` with ``df``. See ``ReleaseEntry`` for the layout options."""
        schema = comma_separated(f"`{column}` {dtype}" for column, dtype in df.dtypes)
        self.entries[name] = ReleaseEntry([], schema, list(folders_by), list(files_by))
        self._add_part(name, df)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table ``name``, creating it if needed. Return the new rows, read back from storage."""
        if name in self:
            self._add_part(name, df)
        else:
            self.write(name, df)
        return self._scan(name, self.paths(name)[-1:])

    def upsert(self, name: str, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert ``df`` on the integer columns ``key_cols``, rewriting only the files that contain matching rows."""
        if name not in self:
            self.write(name, df)
            return
        target_df = self.read(name)
        keys_df = self.append(name, df.select(target_df.columns)).select(*key_cols)
        target_keys_df = target_df.select(*key_cols, "_metadata.file_path")
        matched_df = (
            semi_join_batch(target_keys_df, keys_df, *key_cols)
            if len(key_cols) == 1
            else join_on(target_keys_df, keys_df, key_cols, "left_semi")
        )
        touched_files = {
            _normalize_uri(row.file_path)
            for row in matched_df.select("file_path").distinct().collect()
        }
        if touched_files:
            self._drop_files(name, touched_files)
            self._add_part(
                name,
                join_on(
                    self._scan(name, sorted(touched_files)),
                    keys_df,
                    key_cols,
                    "left_anti",
                ),
            )

    def compact(
        self, name: str, transform: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact the small parts left by repeated appends to ``name`` into one, applying ``transform`` if given.

        With ``transform``, a large part is included once the smaller parts together reach its size, so old rows are
        transformed too, each only a logarithmic number of times. Large single files left by an upsert are skipped.
        """
        sizes = run_concurrently(
            self.spark, partial(files.size, self.spark), self.paths(name)
        )
        to_compact = {path for path, size in sizes.items() if size < SMALL_PART_BYTES}
        if transform:
            to_compact |= _select_parts_to_compact(
                {
                    path: size
                    for path, size in sizes.items()
                    if path.endswith(f"/{name}")
                }
            )
        if len(to_compact) > 1:
            self.link(name, sorted(set(self.paths(name)) - to_compact))
            df = self._scan(name, sorted(to_compact))
            self._add_part(name, transform(df) if transform else df.hint("rebalance"))

    def publish(self, **notes: Any) -> Release:
        """Commit this draft as the current release. ``notes`` record its lineage for later runs."""
        entries = {name: asdict(self.entries[name]) for name in sorted(self.entries)}
        manifest_json = json.dumps({"entries": entries, "notes": notes}, indent=2)
        if not files.create_text(self.spark, self.name, manifest_json):
            raise ConcurrentPublishError(
                f"Another run published release {self.number} in {self.folder}; run this job again."
            )
        return Release(self.spark, self.folder, self.number, dict(self.entries), notes)

    def _unused_path(self, name: str) -> str:
        return f"{self.folder}/{self.number:08d}-{uuid.uuid4().hex[:8]}/{name}"

    def _drop_files(self, name: str, file_paths: set[str]) -> None:
        """Remove ``file_paths`` from the entry, replacing each affected folder with a list of its remaining files."""
        affected_paths = {
            path.rsplit("/", levels)[0]
            for path in file_paths
            for levels in range(path.count("/"))
        }
        parts = set(self.paths(name))
        remaining_files = (
            set(
                map(
                    _normalize_uri,
                    self._scan(name, sorted(parts & affected_paths)).inputFiles(),
                )
            )
            - file_paths
        )
        self.link(name, sorted(parts - affected_paths | remaining_files))

    def _add_part(self, name: str, df: DataFrame) -> None:
        entry = self.entries[name]
        path = self._unused_path(name)
        if entry.files_by:
            grouped_df = df.select(
                "*",
                *named_columns(
                    file_group=f"concat_ws('-', {comma_separated(entry.files_by)})"
                ),
            )
            grouped_df.hint("rebalance", "file_group").write.parquet(
                path, partitionBy="file_group"
            )
        else:
            df.write.parquet(path, partitionBy=list(entry.folders_by) or None)
        self.link(name, [*self.paths(name), path])


def current_release(spark: SparkSession, folder: str) -> Release:
    """Return the latest release in ``folder``, or an empty release if there is none."""
    folder = files.qualify_path(spark, folder)
    number = _find_latest_release_number(spark, folder)
    if not number:
        return Release(spark, folder)
    manifest = json.loads(files.read_text(spark, _release_file(folder, number)))
    entries = {
        name: ReleaseEntry(**entry) for name, entry in manifest["entries"].items()
    }
    return Release(spark, folder, number, entries, manifest["notes"])


def _select_parts_to_compact(sizes: dict[str, int]) -> set[str]:
    """Return the largest part that is no larger than all smaller parts combined, plus those smaller parts."""
    parts = sorted(sizes, key=sizes.get)
    total_bytes = sum(sizes.values())
    while parts and 2 * sizes[parts[-1]] > total_bytes:
        total_bytes -= sizes[parts.pop()]
    return set(parts)


def _find_latest_release_number(spark: SparkSession, folder: str) -> int:
    """Find the latest release by exponential search. Numbers are contiguous, so long histories need few probes."""
    latest, step = 0, 1
    while step:
        if files.exists(spark, _release_file(folder, latest + step)):
            latest, step = latest + step, step * 2
        else:
            step //= 2
    return latest


def _release_file(folder: str, number: int) -> str:
    return f"{folder}/_releases/{number:08d}.json"


def _normalize_uri(uri: str) -> str:
    """Convert a file URI reported by Spark to the format returned by ``files.qualify_path``."""
    return unquote(uri).replace(":///", ":/", 1)
