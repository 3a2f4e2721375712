"""Vectorized byte-level BPE tokenization of Arrow arrays.

Byte-level BPE never merges across a boundary where whitespace follows non-whitespace. Texts are split
into words at those boundaries, the ``tokenizers`` library encodes each distinct word, and the ids are
concatenated. This produces the same ids as encoding the full text, at a fraction of the cost.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from dockline.errors import MissingInputError
from dockline.llm.byte_arrays import split_at_offsets, flatten_binary, concat_groups
from dockline.sources import files

DEFAULT_FILE = "byte_bpe_50k.json"
# Data type of the packed token ids in operator output columns.
ID_DTYPE = np.dtype("<u4")
# Bytes of text that a task encodes per batch.
BATCH_BYTES = 2 * 1024 * 1024
REMEMBERED_WORDS = 500_000
MAX_CACHE_BYTES = 16 * 1024 * 1024
WORDS_PER_CALL = 200

# Non-ASCII code points that the pre-tokenizer's regex treats as whitespace.
MULTIBYTE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_IS_MULTIBYTE_SPACE_SUFFIX = np.isin(
    np.arange(2**16),
    [int.from_bytes(chr(code).encode()[-2:]) for code in MULTIBYTE_SPACES],
)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with the tasks so executors don't need the file.

    With ``special_as_text``, special token strings in the input are encoded as ordinary text.
    """

    definition: str = field(repr=False)
    size: int
    special_as_text: bool = False

    def codec(self) -> Codec:
        """Return the codec for this vocabulary, cached per process."""
        return _get_codec(self)


def load_vocabulary(
    spark: SparkSession, path: str | None = None, *, special_as_text: bool = False
) -> Vocabulary:
    """Read a byte-level BPE tokenizer file. Defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise MissingInputError(
                "Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds it."
            )
        path = f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_FILE}"
    definition = files.read_text(spark, path)
    config = json.loads(definition)
    if not _splits_at_spaces(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    ids = [
        *config["model"]["vocab"].values(),
        *(token["id"] for token in config["added_tokens"]),
    ]
    return Vocabulary(definition, max(ids) + 1, special_as_text)


def _splits_at_spaces(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )


def find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets in UTF-8 ``data`` that no token can span: text boundaries and whitespace after non-whitespace."""
    is_whitespace = (
        (data == ord(" "))
        | (data == ord("\n"))
        | (data == ord("\t"))
        | (data == ord("\r"))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] & (data[:-1] > ord(" "))
    after_multibyte = np.flatnonzero(is_boundary[1:-1] & (data[:-1] >= 0x80)) + 1
    is_boundary[after_multibyte] = ~_IS_MULTIBYTE_SPACE_SUFFIX[
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    ]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class Codec:
    """Converts between text and packed token ids, which are little-endian integers of type ``dtype``."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = vocabulary.special_as_text
        self._spellings = _token_bytes(self._tokenizer)
        self._known_words = self._known_ids = pa.array([], pa.large_binary())
        self._uses = np.empty(0, np.int64)
        self._token_lengths = pc.binary_length(self._spellings).to_numpy()
        self.dtype = np.dtype("<u2" if vocabulary.size <= 2**16 else "<u4")

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Encode each text as packed ids, without adding special tokens."""
        data, text_offsets = flatten_binary(texts)
        word_offsets = find_word_boundaries(data, text_offsets)
        words = split_at_offsets(data, word_offsets).dictionary_encode()
        return concat_groups(
            self._recall(words.dictionary).take(words.indices),
            np.searchsorted(word_offsets, text_offsets),
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode the ids between consecutive ``offsets`` to text. Invalid UTF-8 is replaced with U+FFFD."""
        return [
            text.decode(errors="replace")
            for text in concat_groups(self._spellings.take(ids), offsets).to_pylist()
        ]

    def unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of ids and the token offsets that delimit each packed value."""
        data, byte_offsets = flatten_binary(packed)
        return data.view(self.dtype), byte_offsets // self.dtype.itemsize

    def split(self, ids: np.ndarray, byte_offsets: np.ndarray) -> pa.LargeBinaryArray:
        """Pack a text's ids into one value per byte range. A token belongs to the range containing its first byte."""
        token_byte_offsets = np.append(0, np.cumsum(self._token_lengths[ids]))
        return split_at_offsets(
            ids.view(np.uint8),
            np.searchsorted(token_byte_offsets, byte_offsets) * ids.itemsize,
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of distinct words, calling the tokenizer only for cache misses."""
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._uses) + np.arange(len(cache_misses))
        self._known_words = pa.concat_arrays(
            [self._known_words, words.take(cache_misses)]
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(words.take(cache_misses))]
        )
        self._uses = np.append(self._uses, np.zeros_like(cache_misses))
        self._uses[cache_indices] += 1
        ids = self._known_ids.take(cache_indices)
        if (
            len(self._uses) > REMEMBERED_WORDS
            or self._known_words.nbytes > MAX_CACHE_BYTES
        ):
            self._forget_rare_words()
        return ids

    def _forget_rare_words(self) -> None:
        lengths = pc.binary_length(self._known_words).to_numpy()
        top_indices = np.argsort(lengths / self._uses)[: REMEMBERED_WORDS // 2]
        keep_indices = np.sort(
            top_indices[np.cumsum(lengths[top_indices]) <= MAX_CACHE_BYTES // 2]
        )
        self._known_words, self._known_ids = self._known_words.take(
            keep_indices
        ), self._known_ids.take(keep_indices)
        self._uses = self._uses[keep_indices]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in chunks to cut call overhead, concatenating only where the word boundary is preserved."""
        data, offsets = flatten_binary(words)
        is_chunk_boundary = ~np.isin(
            offsets, find_word_boundaries(data, offsets[:0]), kind="table"
        )
        is_chunk_boundary[::WORDS_PER_CALL] = True
        chunks = (
            [chunk.decode()]
            for chunk in split_at_offsets(data, offsets[is_chunk_boundary]).to_pylist()
        )
        ids = (
            self._tokenizer.encode_batch_fast(chunk, add_special_tokens=False)[0].ids
            for chunk in chunks
        )
        return self.split(np.fromiter(chain.from_iterable(ids), self.dtype), offsets)


@lru_cache(maxsize=1)
def _get_codec(vocabulary: Vocabulary) -> Codec:
    return Codec(vocabulary)


def _token_bytes(tokenizer: Tokenizer) -> pa.LargeBinaryArray:
    """Return each token id's bytes. The file stores printable bytes as is and maps the rest to U+0100 and above."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(printable)), start=256)
    )
    base_vocab = tokenizer.get_vocab(with_added_tokens=False)
    added_tokens = {
        token_id: token.content.encode()
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    bytes_by_id = added_tokens | {
        token_id: token.translate(unicode_to_byte).encode("latin-1")
        for token, token_id in base_vocab.items()
        if token_id not in added_tokens
    }
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        pa.large_binary(),
    )
