"""Round-trip tests for token files compressed as byte or bit planes."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from xxhash import xxh64_intdigest

from dockline.errors import DocklineError
from dockline.llm import queries
from dockline.llm.planes import Layout, ShardReader, ShardWriter
from dockline.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    build_documents,
    read_sample_rows,
)


def build_shard(ids, layout):
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, layout)
    writer.add([None, 5], ids[:30], np.array([10, 30]))
    writer.add([6], ids[30:], np.array([len(ids) - 30]))
    writer.finish()
    return stream.getvalue().to_pybytes()


def iter_expected_documents(rows, library_ids, end_id):
    def sort_key(row):
        signed_hash_key = xxh64_intdigest((row[1] or "").encode(), 42) ^ 2**63
        return row[0] is not None, row[0] or 0, signed_hash_key

    start = 0
    for doc_id, text in sorted(rows, key=sort_key):
        ids = np.array([*library_ids(text), end_id], "<u4")
        yield doc_id, start, len(ids), ids.tobytes()
        start += len(ids)


def test_splits_ids_into_byte_and_bit_planes():
    ids = np.array([0x0102, 0x0301, 0x0503])
    assert Layout(2, 8, 4).to_planes(ids).tolist() == [[2, 1, 3], [1, 3, 5]]
    assert Layout(2, 1, 4).to_planes(ids)[:3].tolist() == [
        [0b01100000],
        [0b10100000],
        [0],
    ]


@pytest.mark.parametrize(
    "layout",
    [Layout(2, 8, 50), Layout(2, 1, 13), Layout(4, 8, 1), Layout(4, 1, 1000)],
    ids=str,
)
def test_range_reads_return_written_ids(layout):
    ids = (
        np.random.default_rng(1)
        .integers(0, 256**layout.id_bytes, 200)
        .astype(layout.dtype)
    )
    reader = ShardReader(pa.BufferReader(build_shard(ids, layout)))
    assert (reader.doc_ids.to_pylist(), reader.doc_edges.tolist()) == (
        [None, 5, 6],
        [0, 10, 30, 200],
    )
    for start, stop in [(0, 200), (0, 0), (49, 51), (50, 100), (199, 200), (200, 200)]:
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()


def test_corruption_is_detected_and_isolated_to_one_chunk():
    # Deliberately corrupted for the test.
    content = bytearray(build_shard(np.arange(200), Layout(2, 8, 50)))
    content[20] ^= 1
    reader = ShardReader(pa.BufferReader(content))
    assert reader.read(50, 200).tolist() == list(range(50, 200))
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize(("plane_bits", "end_id"), [(1, 0), (8, 70_000)])
def test_handles_edge_case_rows(
    odd_docs, vocabulary, library_ids, tmp_path, plane_bits, end_id
):
    output_dir = str(tmp_path / "token files")
    write_token_files(
        odd_docs,
        output_dir,
        vocabulary,
        end_id=end_id,
        plane_bits=plane_bits,
        block_ids=999,
        shard_ids=100,
    )
    (tmp_path / "token files/shards/left-by-a-failed-attempt.planes").write_bytes(
        b"unfinished"
    )
    assert to_multiset(read_token_files(odd_docs.sparkSession, output_dir)) == Counter(
        iter_expected_documents(EDGE_CASE_ROWS, library_ids, end_id)
    )


def test_writes_empty_input_and_rejects_overwrite(spark, no_docs, vocabulary, tmp_path):
    write_token_files(no_docs, str(tmp_path), vocabulary, end_id=0)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(DocklineError, match="already"):
        write_token_files(
            build_documents(spark, ["a"]), str(tmp_path), vocabulary, end_id=0
        )


def test_query_matches_library(harsh_spark, sample_dir, library_ids):
    expected_docs = iter_expected_documents(
        read_sample_rows(sample_dir), library_ids, 0
    )
    expected = Counter((*metadata, zlib.crc32(ids)) for *metadata, ids in expected_docs)
    assert (
        to_multiset(queries.token_file_round_trip(harsh_spark, sample_dir)) == expected
    )
