"""Tests for chunked BPE encoding and decoding, compared with the tokenizers library on unchunked texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dockline.llm import queries
from dockline.llm.bpe import (
    content_defined_chunks,
    decode_ids,
    encode_documents,
    repair_chunk_boundaries,
    encode_shared_chunks,
)
from dockline.llm.tokenizer import MULTIBYTE_SPACES, load_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    build_documents,
    generate_text,
    read_sample_rows,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\x1c",
    "'s",
    "'ll",
    "'",
    "the",
    "12",
    ".",
    ",",
    "<|endoftext|>",
    "<|",
    "é",
    "😀",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS + list(map(chr, MULTIBYTE_SPACES)))
    | st.text(max_size=4),
    max_size=80,
).map("".join)


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(TEXT_STRATEGY, max_size=5), chunk_bytes=st.sampled_from([2, 12, 40])
)
def test_repaired_chunks_match_unchunked_encoding(
    vocabulary, library_ids, texts, chunk_bytes
):
    codec = vocabulary.codec()
    chunks = content_defined_chunks(pa.array(texts, pa.string()), chunk_bytes)
    ids, offsets = codec.unpack(
        repair_chunk_boundaries(codec, chunks, codec.encode(chunks.pieces))
    )
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == list(map(library_ids, texts))
    assert codec.decode(ids, offsets) == texts


def test_word_cache_eviction_preserves_token_ids(vocabulary, library_ids, monkeypatch):
    monkeypatch.setattr("dockline.llm.tokenizer.REMEMBERED_WORDS", 50)
    codec = vocabulary.codec()
    for text in [generate_text(seed, 500) for seed in range(5)]:
        assert codec.unpack(codec.encode(pa.array([text])))[0].tolist() == library_ids(
            text
        )


def test_chunk_boundaries_require_repair(vocabulary, library_ids):
    codec = vocabulary.codec()
    text = generate_text(1, 2000)
    chunks = content_defined_chunks(pa.array([text]), 64)
    unrepaired = codec.encode(chunks.pieces)
    assert codec.unpack(unrepaired)[0].tolist() != library_ids(text)
    assert codec.unpack(repair_chunk_boundaries(codec, chunks, unrepaired))[
        0
    ].tolist() == library_ids(text)


def test_shared_passage_is_encoded_once_regardless_of_offset(
    harsh_spark, vocabulary, library_ids
):
    passage = generate_text(0, 1500)
    texts = [
        f"{generate_text(seed, seed)} {passage} {generate_text(-seed, 5)}"
        for seed in range(1, 30)
    ]
    docs = build_documents(harsh_spark, texts).repartition(3)
    shared_chunks = encode_shared_chunks(docs, vocabulary, chunk_bytes=64).collect()
    assert len({row.digest for row in shared_chunks}) == len(shared_chunks)
    assert sum(len(row.ids) // 2 for row in shared_chunks) == pytest.approx(
        len(library_ids(passage)), rel=0.1
    )
    encoded_rows = encode_documents(docs, vocabulary, chunk_bytes=64).collect()
    actual = {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in encoded_rows
    }
    assert actual == dict(enumerate(map(library_ids, texts)))


def test_decoding_arbitrary_ids_matches_library(spark, vocabulary):
    sequences = [
        *np.random.default_rng(1).integers(0, 400, (200, 12)).tolist(),
        list(range(vocabulary.size)),
        [],
    ]
    packed_df = spark.createDataFrame(
        [(np.array(ids, "<u4").tobytes(),) for ids in sequences] + [(None,)],
        "ids binary",
    )
    expected = Tokenizer.from_str(vocabulary.definition).decode_batch(
        sequences, skip_special_tokens=False
    )
    assert [
        text
        for (text,) in packed_df.select(
            decode_ids(spark, F.col("ids"), vocabulary)
        ).collect()
    ] == [*expected, None]


def test_query_matches_library(spark, sample_dir, library_ids):
    expected = Counter()
    for doc_id, text in read_sample_rows(sample_dir):
        ids = np.array(library_ids(text), "<u4")
        expected[
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        ] += 1
    assert to_multiset(queries.bpe_round_trip(spark, sample_dir)) == expected


def test_handles_edge_case_rows(odd_docs, no_docs, vocabulary, library_ids):
    expected = Counter(
        (doc_id, np.array(library_ids(text), "<u4").tobytes())
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        to_multiset(encode_documents(odd_docs, vocabulary), "doc_id", "ids") == expected
    )
    assert encode_documents(no_docs, vocabulary).count() == 0


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
