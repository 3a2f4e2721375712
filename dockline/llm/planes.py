"""Shard file format for token ids: blocks of ids, transposed into bit or byte planes and compressed.

A shard contains the chunks, followed by three tables of little-endian 64-bit integers and a trailer:

    chunk        one Zstandard frame per plane; a plane holds the same bit, or byte, of every id in the block
    chunk index  the offset of every frame, plus the end offset of the last frame
    doc ids      one per document
    doc ends     the cumulative token count at the end of each document
    trailer      see ``_TRAILER``

Every block except the last has the same number of ids, which allows random access to any range of ids.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

MAGIC = b"DLPLANE1"
# Bytes per id, bits per plane, ids per block, frame count, document count, leading null doc id count, magic.
_TRAILER = struct.Struct("<6q8s")
_INT64_DTYPE = np.dtype("<i8")


@dataclass(frozen=True)
class Layout:
    """Defines how blocks are split into planes. ``plane_bits`` is 8 for byte planes or 1 for bit planes."""

    id_bytes: int
    plane_bits: int
    block_ids: int

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError(
                "Planes are 1 or 8 bits deep, and a block holds at least one id."
            )

    @property
    def dtype(self) -> np.dtype:
        """The NumPy dtype of a token id."""
        return np.dtype(f"<u{self.id_bytes}")

    @property
    def planes(self) -> int:
        """The number of planes in a block."""
        return 8 * self.id_bytes // self.plane_bits

    def to_planes(self, ids: np.ndarray) -> np.ndarray:
        """Transpose token ids into one row of bytes per plane, least significant plane first."""
        matrix = ids.astype(self.dtype).view(np.uint8).reshape(-1, self.id_bytes)
        if self.plane_bits == 1:
            matrix = np.packbits(
                np.unpackbits(matrix, axis=1, bitorder="little"), axis=0
            )
        return np.ascontiguousarray(matrix.T)

    def from_planes(self, planes: np.ndarray, count: int) -> np.ndarray:
        """Reconstruct a block's ``count`` token ids from its planes."""
        matrix = np.stack(planes, axis=1)
        if self.plane_bits == 1:
            matrix = np.packbits(
                np.unpackbits(matrix, axis=0, count=count), axis=1, bitorder="little"
            )
        return matrix.reshape(-1).view(self.dtype)


class ShardWriter:
    """Writes documents to a stream, buffering less than one block of token ids. Null document ids must come first."""

    def __init__(self, stream: pa.NativeFile, layout: Layout) -> None:
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._unwritten = np.empty(0, layout.dtype)
        self._offsets = [0]
        self._doc_ids: list[int | None] = []
        self._doc_ends: list[int] = []
        self.n_ids = 0

    def add(
        self, doc_ids: list[int | None], ids: np.ndarray, end_offsets: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and each document's end offset in ``ids``."""
        self._doc_ids += doc_ids
        self._doc_ends += (self.n_ids + end_offsets).tolist()
        self.n_ids += len(ids)
        self._unwritten = np.concatenate([self._unwritten, ids])
        while len(self._unwritten) >= self._layout.block_ids:
            self._write_block()

    def finish(self) -> None:
        """Flush the last block, then write the tables and the trailer."""
        if len(self._unwritten):
            self._write_block()
        for table in (
            self._offsets,
            [doc_id or 0 for doc_id in self._doc_ids],
            self._doc_ends,
        ):
            self._stream.write(np.array(table, _INT64_DTYPE).tobytes())
        layout = self._layout
        counts = (len(self._offsets) - 1, len(self._doc_ids), self._doc_ids.count(None))
        self._stream.write(
            _TRAILER.pack(
                layout.id_bytes, layout.plane_bits, layout.block_ids, *counts, MAGIC
            )
        )

    def _write_block(self) -> None:
        block, self._unwritten = np.split(self._unwritten, [self._layout.block_ids])
        for plane in self._layout.to_planes(block):
            self._offsets.append(
                self._offsets[-1] + self._stream.write(self._compressor.compress(plane))
            )


class ShardReader:
    """Random-access shard reader. Document ``i`` has id ``doc_ids[i]`` and token range ``doc_edges[i : i + 2]``."""

    def __init__(self, file: pa.NativeFile) -> None:
        tables_end = file.size() - _TRAILER.size
        if (
            tables_end < 0
            or file.read_at(len(MAGIC), file.size() - len(MAGIC)) != MAGIC
        ):
            raise ValueError("This is not a complete token shard.")
        *layout, n_frames, n_docs, n_null_ids, _ = _TRAILER.unpack(
            file.read_at(_TRAILER.size, tables_end)
        )
        tables_size = (n_frames + 1 + 2 * n_docs) * _INT64_DTYPE.itemsize
        tables = np.frombuffer(
            file.read_at(tables_size, tables_end - tables_size), _INT64_DTYPE
        )
        self._offsets, doc_ids, doc_ends = np.split(
            tables, [n_frames + 1, n_frames + 1 + n_docs]
        )
        self._file, self._layout = file, Layout(*layout)
        self._decompressor = zstandard.ZstdDecompressor()
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids)
        self.doc_edges = np.append(0, doc_ends)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the chunks that contain them."""
        block_size = self._layout.block_ids
        blocks = [
            self._read_block(index)
            for index in range(
                start // block_size, (stop + block_size - 1) // block_size
            )
        ]
        return np.concatenate([np.empty(0, self._layout.dtype), *blocks])[
            start % block_size :
        ][: stop - start]

    def _read_block(self, index: int) -> np.ndarray:
        layout = self._layout
        offsets = self._offsets[index * layout.planes : (index + 1) * layout.planes + 1]
        chunk = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        frames = np.split(chunk, offsets[1:-1] - offsets[0])
        planes = np.array(
            [
                np.frombuffer(self._decompressor.decompress(frame), np.uint8)
                for frame in frames
            ]
        )
        return layout.from_planes(
            planes, min(layout.block_ids, self.doc_edges[-1] - index * layout.block_ids)
        )
