"""Read and write a corpus as a single sequence of token ids, stored in shards of compressed planes.

An output folder contains ``shards/``, in the ``planes`` format, and ``manifest/``, a Parquet table that lists
each shard and its offset in the sequence. Every task attempt writes unique file names and the manifest references
only the attempts that Spark accepted, so lost executors and retries can't corrupt the output.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.errors import DocklineError
from dockline.llm.byte_arrays import split_at_offsets, row_ranges, slice_batches
from dockline.llm.documents import select_texts
from dockline.llm.planes import Layout, ShardReader, ShardWriter
from dockline.llm.tokenizer import BATCH_BYTES, ID_DTYPE, Vocabulary
from dockline.llm.workers import Batches, create_file, map_batches, open_file
from dockline.operators.ordering import with_running_totals
from dockline.session import materialize
from dockline.sources import files

IDS_PER_READ = 2**20


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    *,
    end_id: int,
    plane_bits: int = 8,
    block_ids: int = 2**16,
    shard_ids: int = 2**26,
) -> None:
    """Tokenize the documents, append ``end_id`` to each, and write the ids in ascending ``doc_id`` order.

    A shard holds whole documents and is closed once it reaches ``shard_ids`` ids. Null or empty text produces only
    ``end_id``. Null document ids sort first, ties are broken by a hash of the text, and duplicate rows are kept.
    Other columns are ignored. Empty input produces an empty manifest. The folder must not contain existing output.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/manifest"):
        raise DocklineError(f"{folder} already holds token files. Name a new folder.")
    layout = Layout(
        2 if max(vocabulary.size - 1, end_id) < 2**16 else 4, plane_bits, block_ids
    )
    write_partition = partial(
        _write_shards, folder, vocabulary, layout, end_id, shard_ids
    )
    # Range partitioning collects a sample of the sort keys on the driver, so sort by a hash instead of the full text.
    sorted_docs = select_texts(docs).orderBy("doc_id", F.xxhash64("text"))
    shards = materialize(
        map_batches(
            sorted_docs,
            write_partition,
            "shard string, task long, number long, n_tokens long",
        )
    )
    shard_offsets = with_running_totals(shards, ["task", "number"], stop="n_tokens")
    shard_offsets.selectExpr(
        "shard", "stop - n_tokens AS start", "n_tokens"
    ).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    The ids include the end-of-document id and are packed as little-endian unsigned 32-bit integers.
    """
    folder = files.qualify_path(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest")
    one_shard_per_task = manifest.repartition(max(manifest.count(), 1))
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(one_shard_per_task, partial(_read_shards, folder), schema)


def _write_shards(
    folder: str,
    vocabulary: Vocabulary,
    layout: Layout,
    end_id: int,
    shard_ids: int,
    batches: Batches,
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    encoded_batches = _encode_with_end_id(
        vocabulary,
        layout,
        end_id,
        slice_batches(batches, "text", min(BATCH_BYTES, shard_ids)),
    )
    for shard_index, first_batch in enumerate(encoded_batches):
        shard_name = f"{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex}.planes"
        with create_file(f"{folder}/shards/{shard_name}") as stream:
            writer = ShardWriter(stream, layout)
            for encoded_batch in chain([first_batch], encoded_batches):
                writer.add(*encoded_batch)
                if writer.n_ids >= shard_ids:
                    break
            writer.finish()
        yield pa.record_batch(
            {
                "shard": [shard_name],
                "task": [partition_id],
                "number": [shard_index],
                "n_tokens": [writer.n_ids],
            }
        )


def _encode_with_end_id(
    vocabulary: Vocabulary, layout: Layout, end_id: int, batches: Batches
) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    for batch in batches:
        codec = vocabulary.codec()
        ids, offsets = codec.unpack(codec.encode(batch["text"]))
        terminated_ids = np.insert(ids.astype(layout.dtype), offsets[1:], end_id)
        yield batch["doc_id"].to_pylist(), terminated_ids, offsets[1:] + np.arange(
            1, len(offsets)
        )


def _read_shards(folder: str, batches: Batches) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/shards/{entry['shard']}") as file:
            reader = ShardReader(file)
            for start, stop in row_ranges(np.diff(reader.doc_edges), IDS_PER_READ):
                offsets = reader.doc_edges[start : stop + 1]
                ids = reader.read(offsets[0], offsets[-1]).astype(ID_DTYPE)
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start:stop],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": split_at_offsets(
                            ids.view(np.uint8),
                            (offsets - offsets[0]) * ID_DTYPE.itemsize,
                        ).cast(pa.binary()),
                    }
                )
