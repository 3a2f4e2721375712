"""Read and unpack CSV extracts in a landing folder.

A file named ``file_id=<n>...`` has delivery number n, and lower numbers come first. Other files
follow in path order and are identified by a hash of their path.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.errors import MissingInputError
from dockline.functions.csv_text import ENCODING
from dockline.functions.expressions import named_columns
from dockline.sources import files
from dockline.sources.tables import stream_options

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def read_extract_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the lines of the file or folder at ``location``. Large files are read in splits."""
    _require_extracts(spark, location)
    return _decode_lines(spark.read.options(**_TEXT_OPTIONS).text(location))


def stream_extract_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read extract lines as a stream. Each file is processed once, regardless of its age on arrival."""
    _require_extracts(spark, folder)
    reader = spark.readStream.options(
        **_TEXT_OPTIONS, **stream_options(spark, files_per_batch)
    )
    return _decode_lines(reader.text(folder))


def extracts_fingerprint(spark: SparkSession, location: str) -> str:
    """Return a fingerprint that changes when an extract is added, replaced or removed."""
    _require_extracts(spark, location)
    return files.fingerprint(spark, [location])


def unpack_archive(archive_df: DataFrame, folder: str) -> None:
    """Restore each file of an ``extract_files`` table, byte for byte, into a landing folder.

    Executors write to a hidden temporary file and then rename it, so a retried task leaves no partial file.
    """
    # Python tasks access storage through Arrow, which uses the s3 scheme instead of Hadoop's s3a.
    uri = re.sub(
        "^s3a:",
        "s3:",
        quote(files.qualify_path(archive_df.sparkSession, folder), safe=":/@"),
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        for batch in batches:
            for file_id, content in zip(*batch.columns):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, f"{root}/file_id={file_id}.csv")
            yield batch.select(["file_id"])

    filesystem, path = files.resolve_path(archive_df.sparkSession, folder)
    filesystem.mkdirs(path)
    file_ids_df = archive_df.select("file_id", "content").mapInArrow(
        write_files, "file_id bigint"
    )
    file_ids_df.write.format("noop").mode("append").save()


def _require_extracts(spark: SparkSession, location: str) -> None:
    if not files.exists(spark, location):
        raise MissingInputError(f"No extracts were found: {location} does not exist.")


def _decode_lines(raw_df: DataFrame) -> DataFrame:
    """Decode each line as Latin-1, which works because the text source preserves the raw bytes."""
    decoded_df = raw_df.select(
        named_columns(
            file_path="_metadata.file_path",
            file_size="_metadata.file_size",
            split_start="_metadata.file_block_start",
            line_bytes="octet_length(value) + 1",
            line=f"decode(binary(value), '{ENCODING}')",
        )
    )
    return decoded_df.withColumn(
        "line", F.expr(r"if(endswith(line, '\r'), left(line, line_bytes - 2), line)")
    )
