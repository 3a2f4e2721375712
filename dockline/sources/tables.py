"""Input tables stored as plain Parquet: one ``<table>.parquet`` file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockline import schemas
from dockline.errors import MissingInputError
from dockline.sources import files

BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


def table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return the path of ``table`` in ``data_dir``, raising ``MissingInputError`` if it doesn't exist."""
    path = f"{data_dir}/{table}.parquet"
    if not files.exists(spark, path):
        raise MissingInputError(f"Table {table} was not found in {data_dir}.")
    return path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``table`` with its declared schema."""
    return spark.read.schema(schemas.ddl(table)).parquet(
        table_path(spark, data_dir, table)
    )


def stream_options(
    spark: SparkSession, files_per_batch: int | None
) -> dict[str, int | str]:
    """Return stream options that accept files of any age and cap batch size, by default at one full task per core."""
    # By default, Spark silently skips files over a week older than the newest one, which would drop backfills.
    age_options = {"maxFileAge": "36500d"}
    if files_per_batch:
        return age_options | {"maxFilesPerTrigger": files_per_batch}
    return age_options | {
        "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
    }


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``table`` as a Parquet file stream with its declared schema."""
    table_path(spark, data_dir, table)
    reader = spark.readStream.schema(schemas.ddl(table)).options(
        **stream_options(spark, files_per_batch)
    )
    # A file stream requires a folder or a glob pattern; this pattern also matches a single-file table.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")
