"""BPE encoding with chunk-level deduplication across documents, and decoding.

A rolling hash splits each text into content-defined chunks. Boundaries depend only on nearby bytes, so duplicates,
near-duplicates and quoted passages produce the same chunks. A chunk that occurs more than once in the corpus is
encoded once and joined back to the documents that contain it. A boundary may fall inside a word, so the text around
each boundary is then re-encoded until the token ids exactly match those of the unchunked text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from dockline.llm.byte_arrays import (
    split_at_offsets,
    flatten_binary,
    concat_groups,
    row_ranges,
    slice_batches,
)
from dockline.llm.documents import select_texts
from dockline.llm.tokenizer import (
    BATCH_BYTES,
    ID_DTYPE,
    Codec,
    Vocabulary,
    find_word_boundaries,
)
from dockline.llm.workers import Batches, map_batches, ship_library
from dockline.operators.joins import Lookup, join_lookups
from dockline.session import materialize

CHUNK_BYTES = 512
WINDOW_BYTES = 16

_BASE = 0x9E3779B1


@dataclass(frozen=True)
class Chunks:
    """Chunked texts in one UTF-8 ``data`` buffer. ``edges`` holds the chunk offsets, a superset of ``text_edges``."""

    data: np.ndarray
    text_edges: np.ndarray
    edges: np.ndarray

    @property
    def pieces(self) -> pa.Array:
        """The bytes of each chunk."""
        return split_at_offsets(self.data, self.edges)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each chunk's source text."""
        return np.searchsorted(self.text_edges, self.edges[:-1], side="right") - 1

    def digests(self) -> pa.Array:
        """Compute a 128-bit hash of each chunk."""
        return pa.array(
            map(xxh3_128_digest, self.pieces.to_numpy(zero_copy_only=False)),
            pa.binary(),
        )


def content_defined_chunks(texts: pa.Array, chunk_bytes: int) -> Chunks:
    """Split before each character whose preceding window hashes into the lowest ``1 / chunk_bytes`` of the range."""
    data, text_offsets = flatten_binary(texts)
    hashes = data * np.uint32(_BASE)
    hashes ^= hashes >> np.uint32(15)
    width = 1
    while width < WINDOW_BYTES:
        hashes = hashes[:-width] * np.uint32(pow(_BASE, width, 2**32)) + hashes[width:]
        width *= 2
    boundaries = np.flatnonzero(hashes[:-1] < 2**32 // chunk_bytes) + WINDOW_BYTES
    relative_offsets = (
        boundaries
        - text_offsets[np.searchsorted(text_offsets, boundaries, side="right") - 1]
    )
    boundaries = boundaries[
        (relative_offsets >= WINDOW_BYTES) & (data[boundaries] & 0xC0 != 0x80)
    ]
    # Repetitive text can trigger a boundary at every window, so drop boundaries too close to the previous one.
    boundaries = boundaries[np.diff(boundaries, prepend=0) >= WINDOW_BYTES]
    return Chunks(data, text_offsets, np.union1d(boundaries, text_offsets))


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_bytes: int = CHUNK_BYTES,
    *,
    and_decode: bool = False,
) -> DataFrame:
    """Encode each input row into ``doc_id``, ``n_tokens`` and ``ids`` (packed little-endian uint32).

    The ids match the tokenizer's output for the whole text, without added special tokens. Null or empty text
    produces no tokens. ``doc_id`` is passed through, including nulls and duplicates, and other columns are ignored.
    ``and_decode`` adds ``text``, equivalent to applying ``decode_ids`` but without a second Python process per task.
    """
    compressed_docs, chunk_refs = _prepare_documents(docs, chunk_bytes)
    shared_chunks = _build_shared_chunk_table(
        compressed_docs, chunk_refs, vocabulary, chunk_bytes
    )
    matched_refs = join_lookups(
        chunk_refs, [Lookup(shared_chunks, ["digest"], how="inner")], "key"
    )
    shared_by_doc = matched_refs.groupBy("key").agg(
        F.collect_set(F.struct("digest", "ids")).alias("ready")
    )
    assemble = partial(_assemble_token_ids, vocabulary, chunk_bytes, and_decode)
    schema = "doc_id long, n_tokens long, ids binary" + (
        ", text string" if and_decode else ""
    )
    return map_batches(
        compressed_docs.join(shared_by_doc, "key", "left"), assemble, schema
    )


def encode_shared_chunks(
    docs: DataFrame, vocabulary: Vocabulary, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return the ``digest`` and packed ``ids`` of each chunk shared by multiple rows at the given ``chunk_bytes``."""
    return _build_shared_chunk_table(
        *_prepare_documents(docs, chunk_bytes), vocabulary, chunk_bytes
    )


def decode_ids(spark: SparkSession, ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode packed ``ids`` to text, including special tokens. Nulls are preserved; invalid UTF-8 becomes U+FFFD."""
    ship_library(spark)

    def decode(batch: pa.Array) -> pa.Array:
        filled = batch.fill_null(b"")
        results = []
        for start, stop in row_ranges(pc.binary_length(filled).to_numpy(), BATCH_BYTES):
            data, offsets = flatten_binary(filled[start:stop])
            results.append(
                pa.array(
                    vocabulary.codec().decode(
                        data.view(ID_DTYPE), offsets // ID_DTYPE.itemsize
                    )
                )
            )
        return pc.if_else(batch.is_valid(), pa.concat_arrays(results), None)

    return F.arrow_udf(decode, "string")(ids)


def repair_chunk_boundaries(
    codec: Codec, chunks: Chunks, chunk_token_ids: pa.Array
) -> pa.Array:
    """Merge the packed token ids of separately encoded chunks into the packed token ids of each whole text.

    The word at each chunk boundary is re-encoded. If its ids change, the adjacent words are re-encoded as
    well, repeating until no ids change.
    """
    word_offsets = find_word_boundaries(chunks.data, chunks.text_edges)
    words = split_at_offsets(chunks.data, word_offsets)
    word_ids = codec.split(codec.unpack(chunk_token_ids)[0], word_offsets)

    inner_boundaries = chunks.edges[~np.isin(chunks.edges, chunks.text_edges)]
    pending = np.unique(
        np.searchsorted(word_offsets, inner_boundaries, side="right") - 1
    )
    while len(pending):
        new_ids = codec.encode(words.take(pending))
        changed = pending[
            pc.not_equal(new_ids, word_ids.take(pending)).to_numpy(zero_copy_only=False)
        ]
        if len(changed):
            word_ids = pc.replace_with_mask(
                word_ids, np.bincount(pending, minlength=len(words)) > 0, new_ids
            )
        pending = np.union1d(
            changed[changed > 0] - 1, changed[changed < len(words) - 1] + 1
        )
    return concat_groups(word_ids, np.searchsorted(word_offsets, chunks.text_edges))


def _prepare_documents(
    docs: DataFrame, chunk_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return compressed documents and chunk references. The join key includes ``doc_id`` to avoid duplicate-text skew."""
    keyed_docs = select_texts(docs).withColumn("key", F.xxhash64("doc_id", "text"))
    chunk_refs = materialize(
        map_batches(
            keyed_docs, partial(_list_chunks, chunk_bytes), "key long, digest binary"
        )
    )
    return (
        map_batches(
            keyed_docs, _compress_batches, "doc_id long, key long, frame binary"
        ),
        chunk_refs,
    )


def _build_shared_chunk_table(
    compressed_docs: DataFrame,
    chunk_refs: DataFrame,
    vocabulary: Vocabulary,
    chunk_bytes: int,
) -> DataFrame:
    ref_counts = chunk_refs.groupBy("digest").agg(
        F.min("key").alias("key"), F.count("*").alias("uses")
    )
    assignments = (
        ref_counts.filter("uses > 1")
        .groupBy("key")
        .agg(F.collect_list("digest").alias("digests"))
    )
    # An outer join adds no filter on the document side, so Spark can reuse this shuffle for the final join.
    joined_docs = compressed_docs.join(assignments, "key", "left")
    return map_batches(
        joined_docs,
        partial(_encode_shared_batches, vocabulary, chunk_bytes),
        "digest binary, ids binary",
    )


def _list_chunks(chunk_bytes: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", BATCH_BYTES):
        chunks = content_defined_chunks(batch["text"], chunk_bytes)
        chunk_refs = pa.table(
            {"key": batch["key"].take(chunks.rows), "digest": chunks.digests()}
        )
        yield from chunk_refs.group_by(
            chunk_refs.column_names, use_threads=False
        ).aggregate([]).to_batches()


def _compress_batches(batches: Batches) -> Batches:
    """Compress texts with Zstandard, which reduces the shuffle for the shared-chunk join by a quarter."""
    compressor = zstandard.ZstdCompressor()
    for batch in slice_batches(batches, "text", BATCH_BYTES):
        frames = map(
            compressor.compress, batch["text"].cast(pa.large_binary()).to_pylist()
        )
        yield batch.drop_columns(["text"]).append_column(
            "frame", pa.array(frames, pa.binary())
        )


def _decompress_and_chunk(
    batches: Batches, chunk_bytes: int
) -> Iterator[tuple[pa.RecordBatch, Chunks]]:
    """Yield size-limited batch slices, each paired with the chunks of its decompressed texts."""
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        frames = batch["frame"].to_pylist()
        for start, stop in row_ranges(
            np.array([*map(zstandard.frame_content_size, frames)]), BATCH_BYTES
        ):
            texts = pa.array(
                map(decompressor.decompress, frames[start:stop]), pa.large_binary()
            )
            yield batch.slice(start, stop - start), content_defined_chunks(
                texts, chunk_bytes
            )


def _encode_shared_batches(
    vocabulary: Vocabulary, chunk_bytes: int, batches: Batches
) -> Batches:
    """Encode each shared chunk from its assigned document: the one with the smallest key that contains it."""
    assigned_batches = (batch.filter(batch["digests"].is_valid()) for batch in batches)
    # Duplicate rows land in the same task, so track digests to emit each chunk only once.
    emitted: set[bytes] = set()
    for batch, chunks in _decompress_and_chunk(assigned_batches, chunk_bytes):
        pending = set(batch["digests"].flatten().to_pylist()) - emitted
        index_by_digest = {
            digest: i
            for i, digest in enumerate(chunks.digests().to_pylist())
            if digest in pending
        }
        emitted.update(index_by_digest)
        ids = vocabulary.codec().encode(
            chunks.pieces.take(pa.array(index_by_digest.values(), pa.int64()))
        )
        yield pa.record_batch(
            {
                "digest": pa.array(list(index_by_digest), pa.binary()),
                "ids": ids.cast(pa.binary()),
            }
        )


def _assemble_token_ids(
    vocabulary: Vocabulary, chunk_bytes: int, and_decode: bool, batches: Batches
) -> Batches:
    for batch, chunks in _decompress_and_chunk(batches, chunk_bytes):
        codec = vocabulary.codec()
        shared_digests, shared_ids = batch["ready"].flatten().flatten()
        indices = (
            pc.index_in(chunks.digests(), shared_digests)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        unmatched = np.flatnonzero(indices < 0)
        indices[unmatched] = len(shared_ids) + np.arange(len(unmatched))
        encodings = pa.concat_arrays(
            [
                shared_ids.cast(pa.large_binary()),
                codec.encode(chunks.pieces.take(unmatched)),
            ]
        )
        ids, offsets = codec.unpack(
            repair_chunk_boundaries(codec, chunks, encodings.take(indices))
        )
        packed_ids = split_at_offsets(
            ids.astype(ID_DTYPE).view(np.uint8), offsets * ID_DTYPE.itemsize
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "ids": packed_ids.cast(pa.binary()),
        }
        yield pa.record_batch(
            columns | ({"text": codec.decode(ids, offsets)} if and_decode else {})
        )
