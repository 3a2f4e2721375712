"""Register the warehouse tables as SQL views that always point to the current release.

Each table is a view over its current files, which Spark resolves again for every query, in every session.
The warehouse folder records its registered schemas, and each job that publishes to it refreshes their views.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from itertools import groupby

from pyspark.sql import SparkSession

from dockline import schemas
from dockline.errors import DocklineError
from dockline.functions.expressions import comma_separated, quoted
from dockline.session import run_concurrently
from dockline.sources import files
from dockline.sources.releases import Release

# The session setting and table property that record which warehouse the views belong to.
_WAREHOUSE_CONF = "spark.dockline.views.warehouse"
_WAREHOUSE_TABLE_PROPERTY = "'dockline.warehouse'"


def register_in_schema(
    spark: SparkSession, release: Release, schema: str
) -> Mapping[str, str]:
    """Register the tables in a catalog ``schema``, creating it if needed. Return each table's SQL name."""
    if not re.fullmatch(r"\w+", schema, re.ASCII):
        raise DocklineError(
            f"{schema!r} can't name a schema. Use letters, digits and underscores."
        )
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    filesystem, marker = files.resolve_path(
        spark, f"{release.folder}/_schemas/{schema}"
    )
    filesystem.mkdirs(marker)
    return _sync_schema_tables(spark, release, schema)


def register_in_session(spark: SparkSession, release: Release) -> Mapping[str, str]:
    """Register the tables as temporary views without triggering a Spark job. Return each table's SQL name."""
    view_names = {table: f"dockline_{table}" for table in schemas.WAREHOUSE_TABLES}
    for table, name in view_names.items():
        spark.read.schema(schemas.ddl(table)).parquet(
            *release.paths(table)
        ).createOrReplaceTempView(name)
    spark.conf.set(_WAREHOUSE_CONF, release.folder)
    return view_names


def follow_release(spark: SparkSession, release: Release) -> None:
    """Update this warehouse's temporary and catalog views to point to ``release``."""
    if spark.conf.get(_WAREHOUSE_CONF, None) == release.folder:
        register_in_session(spark, release)
    for marker in files.glob_paths(spark, f"{release.folder}/_schemas/*"):
        schema = marker.rpartition("/")[2]
        # The schema may have been dropped or reassigned to another warehouse since it was registered.
        if _get_table_warehouse(spark, f"`{schema}`.fact_orders") == release.folder:
            _sync_schema_tables(spark, release, schema)


def _get_table_warehouse(spark: SparkSession, table: str) -> str | None:
    if not spark.catalog.tableExists(table):
        return None
    return (
        spark.sql(f"SHOW TBLPROPERTIES {table} ({_WAREHOUSE_TABLE_PROPERTY})")
        .first()
        .value
    )


def _sync_schema_tables(
    spark: SparkSession, release: Release, schema: str
) -> Mapping[str, str]:
    view_names = {table: f"`{schema}`.{table}" for table in schemas.WAREHOUSE_TABLES}
    properties = (
        f"TBLPROPERTIES ({_WAREHOUSE_TABLE_PROPERTY} = {quoted(release.folder)})"
    )
    statements = [
        f"CREATE OR REPLACE VIEW {name} {properties} AS {_scan(release, table)}"
        for table, name in view_names.items()
    ]
    run_concurrently(spark, spark.sql, statements)
    return view_names


def _scan(release: Release, table: str) -> str:
    """Build the SQL query that reads the table, using one glob pattern per file system."""
    columns = comma_separated(
        f"CAST({name} AS {dtype}) AS {name}"
        for name, dtype in schemas.TABLES[table].items()
    )
    split_paths = sorted(
        re.fullmatch("([^/]*(?://[^/]*)?/)(.*)", path).groups()
        for path in release.paths(table)
    )
    scans = []
    for root, paths in groupby(split_paths, key=lambda parts: parts[0]):
        escaped_paths = ",".join(
            re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", path) for _, path in paths
        )
        pattern = f"{root}{{{escaped_paths}}}".replace("`", "``")
        scans.append(f"SELECT {columns} FROM parquet.`{pattern}`")
    return " UNION ALL ".join(scans)
