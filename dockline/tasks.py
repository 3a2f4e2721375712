"""Helpers for running this library's Python code on Spark executors."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dockline.session import create_scratch_folder
from dockline.sources import files

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).parent
_ARCHIVE_NAME = "dockline-for-tasks.zip"
_PACKAGE_UPLOAD_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute dockline to the executors so tasks can import it without installing it.

    Skipped if dockline was imported from an archive, since ``--py-files`` has already distributed it.
    """
    with _PACKAGE_UPLOAD_LOCK:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module_path.relative_to(_PACKAGE_DIR.parent)),
                    module_path.read_bytes(),
                )
        archive_path = f"{create_scratch_folder(spark)}/{_ARCHIVE_NAME}"
        filesystem, hadoop_path = files.resolve_path(spark, archive_path)
        stream = filesystem.create(hadoop_path, False)
        try:
            stream.write(buffer.getvalue())
        finally:
            stream.close()
        spark.sparkContext.addPyFile(archive_path)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Distribute this library to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)
