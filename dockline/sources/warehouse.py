"""Open, publish and clone a stored star schema."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from dockline import schemas
from dockline.errors import MissingInputError
from dockline.sources import files
from dockline.sources.catalog import follow_release
from dockline.sources.releases import Draft, ReleaseEntry, Release, current_release


class Warehouse(Mapping[str, DataFrame]):
    """Star schema tables of a release or draft, keyed by name. A table's files are listed once, on first access."""

    def __init__(self, release: Release):
        self.release = release
        self._scans: dict[tuple[str, ...], DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        paths = tuple(self.release.paths(table))
        if paths not in self._scans:
            self._scans[paths] = self.release.spark.read.schema(
                schemas.ddl(table)
            ).parquet(*paths)
        return self._scans[paths]

    def __iter__(self) -> Iterator[str]:
        return iter(schemas.WAREHOUSE_TABLES)

    def __len__(self) -> int:
        return len(schemas.WAREHOUSE_TABLES)

    def fingerprint(self) -> str:
        """Return a short fingerprint that changes whenever any table changes."""
        paths = [path for table in self for path in self.release.paths(table)]
        return files.fingerprint(self.release.spark, paths)


def open_warehouse(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    """Open the latest release in ``warehouse_dir``, falling back to plain ``<table>.parquet`` tables."""
    release = current_release(spark, warehouse_dir)
    if not release.number:
        for table in schemas.WAREHOUSE_TABLES:
            if files.exists(spark, f"{warehouse_dir}/{table}.parquet"):
                release.entries[table] = ReleaseEntry(
                    [f"{table}.parquet"], schemas.ddl(table)
                )
    if not release.entries:
        raise MissingInputError(
            f"No warehouse was found in {warehouse_dir}. Load one first."
        )
    return Warehouse(release)


def publish_warehouse(draft: Draft, **metadata: Any) -> Warehouse:
    """Publish the draft as a new release and point the warehouse's catalog tables and views at it."""
    release = draft.publish(**metadata)
    follow_release(draft.spark, release)
    return Warehouse(release)


def clone_warehouse(spark: SparkSession, source_dir: str, target_dir: str) -> Warehouse:
    """Create a shallow, copy-on-write clone of the source warehouse in ``target_dir``.

    No data is copied, and jobs that run on the clone never modify the source.
    """
    source_release = open_warehouse(spark, source_dir).release
    draft = current_release(spark, target_dir).draft(keep=False)
    for table in source_release.entries.keys() & schemas.WAREHOUSE_TABLES:
        draft.link(table, source_release.paths(table), schema=schemas.ddl(table))
    return publish_warehouse(draft, cloned_from=source_release.folder)
