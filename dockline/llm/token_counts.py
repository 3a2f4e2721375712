"""Count tokens per document in unindexed flat token files delimited by end-of-document ids.

Files are split into blocks that tasks scan independently, so even a single large file is processed in parallel. A
prefix sum of per-block separator counts assigns document indices, which are used to merge documents that span blocks.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.functions.expressions import named_columns
from dockline.llm.workers import Batches, map_batches, open_file
from dockline.operators.ordering import with_running_totals
from dockline.session import materialize

BLOCK_IDS = 2**22
BYTES_PER_TASK = 128 * 1024 * 1024
COLUMNS = ("doc_index", "path", "start", "n_tokens", "terminated")


def list_flat_token_files(spark: SparkSession, location: str) -> DataFrame:
    """List the ``path`` and byte ``length`` of files in a folder or matching a glob, without reading their content."""
    return spark.read.format("binaryFile").load(location).select("path", "length")


def count_tokens(
    token_files: DataFrame,
    separator: int,
    id_bytes: int = 2,
    block_ids: int = BLOCK_IDS,
) -> DataFrame:
    """Count tokens per document in ``token_files`` (``path``, ``length``) of little-endian unsigned ids.

    Returns ``doc_index`` (zero-based, ordered by path and position), ``path``, ``start`` (token offset in the file),
    ``n_tokens`` (excluding the separator) and ``terminated``. Consecutive separators delimit an empty document.
    Ids after a file's last separator form an unterminated document; documents never span files.

    Empty files and rows with a null path or length are skipped, paths are deduplicated, and other columns
    are ignored. Raises ``ValueError`` if a file length is not a multiple of ``id_bytes``.
    """
    scan_blocks = partial(_find_document_ends, separator, np.dtype(f"<u{id_bytes}"))
    schema = "path string, first long, size long, ends array<long>"
    blocks = materialize(
        map_batches(_plan_blocks(token_files, id_bytes, block_ids), scan_blocks, schema)
    )
    end_counts = blocks.selectExpr("path", "first", "size(ends) AS n_ends")
    running_totals = with_running_totals(
        end_counts, ["path", "first"], ends_so_far="n_ends"
    )
    # Split each block into one segment per document end, plus a trailing segment that continues in the next block.
    segments = blocks.join(running_totals, ["path", "first"]).selectExpr(
        "*", "posexplode(array_append(ends, size)) AS (piece, stop)"
    )
    spans = segments.withColumn(
        "offset", F.expr("coalesce(get(ends, piece - 1) + 1, 0)")
    ).select(
        "path",
        *named_columns(
            doc_index="ends_so_far - n_ends + piece",
            start="first + offset",
            n_tokens="stop - offset",
            terminated="stop < size",
            is_last="piece = n_ends",
            is_whole="piece > 0 AND piece < n_ends",
        ),
    )
    boundary_spans = spans.filter("NOT is_whole AND (n_tokens > 0 OR NOT is_last)")
    merged_spans = boundary_spans.groupBy("doc_index", "path").agg(
        *named_columns(
            start="min(start)", n_tokens="sum(n_tokens)", terminated="max(terminated)"
        )
    )
    return spans.filter("is_whole").select(*COLUMNS).unionByName(merged_spans)


def _plan_blocks(token_files: DataFrame, id_bytes: int, block_ids: int) -> DataFrame:
    """Return one row per block, distributed evenly across partitions."""
    unique_files = (
        token_files.filter("path IS NOT NULL AND length > 0")
        .groupBy("path")
        .agg(F.max("length").alias("length"))
    )
    total_bytes, misaligned_path = unique_files.selectExpr(
        "sum(length)", f"min(if(length % {id_bytes} > 0, path, NULL))"
    ).first()
    if misaligned_path:
        raise ValueError(
            f"{misaligned_path} does not hold a whole number of {id_bytes}-byte ids."
        )
    file_sizes = unique_files.selectExpr("path", f"length DIV {id_bytes} AS file_size")
    block_starts = file_sizes.withColumn(
        "first", F.expr(f"explode(sequence(0L, file_size - 1, {block_ids}L))")
    )
    n_partitions = max(
        math.ceil((total_bytes or 0) / BYTES_PER_TASK),
        unique_files.sparkSession.sparkContext.defaultParallelism,
    )
    return block_starts.withColumn(
        "size", F.expr(f"least({block_ids}L, file_size - first)")
    ).repartition(n_partitions)


def _find_document_ends(separator: int, dtype: np.dtype, batches: Batches) -> Batches:
    """Yield the document end offsets in each block. An unterminated document ends just past the file's last block."""
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = block["path"]
        start = block["first"]
        size = block["size"]
        with open_file(path) as file:
            ids = np.frombuffer(
                file.read_at(size * dtype.itemsize, start * dtype.itemsize), dtype, size
            )
        end_offsets = np.flatnonzero(ids == separator)
        if start + size == block["file_size"] and ids[-1] != separator:
            end_offsets = np.append(end_offsets, size)
        ends_array = pa.ListArray.from_arrays([0, len(end_offsets)], end_offsets)
        yield pa.record_batch(
            {"path": [path], "first": [start], "size": [size], "ends": ends_array}
        )
