"""Helpers for shipping this library to executors and accessing shared storage from Python tasks."""

from __future__ import annotations

import pyarrow as pa
from pyarrow import fs

from dockline.tasks import Batches, map_batches, ship_library

__all__ = ["Batches", "create_file", "map_batches", "open_file", "ship_library"]


def open_file(location: str) -> pa.NativeFile:
    """Open the file at a Hadoop-style path for random-access reads."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def create_file(location: str) -> pa.NativeFile:
    """Open an output stream at a Hadoop-style path, creating parent directories as needed."""
    filesystem, path = _resolve_filesystem(location)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
