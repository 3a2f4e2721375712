"""Hadoop FileSystem helpers that work with local, HDFS and object store paths."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path with its scheme."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.exists(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob ``pattern``."""
    filesystem, path = resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or []
    )


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file as bytes."""
    filesystem, path = resolve_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file as text."""
    return read_bytes(spark, location).decode()


def create_text(spark: SparkSession, location: str, text: str) -> bool:
    """Atomically create a small UTF-8 file. Return False if the path already exists."""
    folder, _, name = location.rpartition("/")
    filesystem, target_path = resolve_path(spark, location)
    _, temp_path = resolve_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return not filesystem.exists(target_path) and filesystem.rename(
        temp_path, target_path
    )


def replace_content(spark: SparkSession, location: str, content: bytes) -> None:
    """Overwrite the small file at ``location`` in place with ``content``. Fails if the path is a folder."""
    filesystem, path = resolve_path(spark, location)
    stream = filesystem.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def fingerprint(spark: SparkSession, locations: Sequence[str]) -> str:
    """Return a fingerprint that changes when a file under ``locations`` is added, modified or removed."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(locations))
    )
    digest_expr = "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    return files_df.selectExpr(
        f"concat_ws('-', string(count(*)), {digest_expr})"
    ).first()[0]
