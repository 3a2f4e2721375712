"""SimHash near-deduplication over a Gray-order hierarchical index.

Identical fingerprints are deduplicated first, so any number of copies takes one index entry. The distinct ones are
partitioned into task-sized shards, each shard is searched with its own ``GrayIndex``, and matching pairs are
contracted into connected components. No match is missed, and neither texts nor pairs are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dockline.functions.expressions import comma_separated, named_columns
from dockline.llm.byte_arrays import slice_batches
from dockline.llm.components import STAR_SCHEMA, connected_components, contract_to_stars
from dockline.llm.documents import TEXT_HASH, document_join_condition, select_texts
from dockline.llm.gray_index import GrayIndex
from dockline.llm.screen import apply_with_bloom_filter
from dockline.llm.workers import Batches, map_batches
from dockline.operators.joins import Lookup, join_lookups, union_all
from dockline.session import materialize

SEED = 42
BATCH_BYTES = 4 * 1024 * 1024
# The maximum number of shingles whose bits can be summed without overflowing 16-bit counters.
SHINGLES_PER_BLOCK = 2**16 - 1
SHARD_KEY = ("mask", "pattern")


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match when the Hamming distance between their word-shingle fingerprints is at most ``max_distance``.

    ``shard_size`` limits the number of fingerprints per index tree. It affects the query plan, not the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    shard_size: int = 8_192


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the unsigned SimHash of UTF-8 text: the bits set in over half the XXH64 hashes of its shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms
    a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, SHINGLES_PER_BLOCK):
        shifted = (
            words[start + offset : start + offset + SHINGLES_PER_BLOCK]
            for offset in range(width)
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), "little")


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits as a signed long) and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the connected component, or null if all of its ids are null.
    Null and blank texts have fingerprint zero and are matched like any other text. Other columns are ignored.
    """
    return _with_representatives(docs, config).selectExpr(
        "doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def remove_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id from each near-duplicate group, unchanged.

    Null ids sort last, and the text hash breaks ties. Rows with the same id and text are deduplicated to one.
    """
    grouped = _with_representatives(docs, config)
    is_representative = "doc_id <=> keeper.doc_id AND text_hash = keeper.text_hash"
    key_counts = grouped.groupBy(
        "doc_id", "text_hash", *named_columns(is_keeper=is_representative)
    ).count()
    surplus = materialize(key_counts.filter("NOT is_keeper OR count > 1").drop("count"))
    return apply_with_bloom_filter(
        docs, surplus, partial(_drop_duplicate_rows, surplus)
    )


def fingerprint_components(
    fingerprints: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``fingerprint`` and ``component`` for each fingerprint with a match. The input must be distinct."""
    shards = (
        _assign_shards(fingerprints.select("fingerprint"), config)
        .repartition(*SHARD_KEY)
        .sortWithinPartitions(*SHARD_KEY)
    )
    edges = map_batches(
        shards, partial(_search_shards, config.max_distance), STAR_SCHEMA
    )
    return connected_components(edges).toDF("fingerprint", "component")


def _drop_duplicate_rows(surplus: DataFrame, docs: DataFrame) -> DataFrame:
    """Drop the rows listed in ``surplus``, keeping one copy of each group representative."""
    retained = docs.join(surplus, document_join_condition(docs, surplus), "left_anti")
    repeated_representatives = surplus.filter("is_keeper")
    if repeated_representatives.isEmpty():
        return retained
    copies = docs.join(
        repeated_representatives,
        document_join_condition(docs, repeated_representatives),
        "left_semi",
    )
    packed = copies.select(
        "doc_id", *named_columns(text_hash=TEXT_HASH, document="struct(*)")
    )
    return retained.union(
        packed.dropDuplicates(["doc_id", "text_hash"]).select("document.*")
    )


def _with_representatives(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key and fingerprint, with the key of its component's representative as ``keeper``."""
    texts = select_texts(docs).withColumn("text_hash", F.expr(TEXT_HASH))
    fingerprint_fn = partial(_fingerprint_batches, config.shingle_words)
    fingerprints = materialize(
        map_batches(
            texts, fingerprint_fn, "doc_id long, text_hash long, fingerprint long"
        )
    )
    min_key = named_columns(
        first="min(struct(doc_id IS NULL AS nameless, doc_id, text_hash))"
    )
    distinct = materialize(fingerprints.groupBy("fingerprint").agg(*min_key))
    with_components = distinct.join(
        fingerprint_components(distinct, config), "fingerprint", "left"
    )
    members = materialize(
        with_components.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("keeper"))
    resolved = join_lookups(
        members, [Lookup(representatives, ["component"])], "fingerprint"
    ).select("fingerprint", "keeper")
    return join_lookups(fingerprints, [Lookup(resolved, ["fingerprint"])], "doc_id")


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", BATCH_BYTES):
        fingerprints = [
            fingerprint(text, shingle_words)
            for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
        signed = pa.array(np.array(fingerprints, np.uint64).view(np.int64))
        yield batch.drop_columns(["text"]).append_column("fingerprint", signed)


def _assign_shards(fingerprints: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign fingerprints to shards so that any two within ``max_distance`` share at least one shard.

    A shard holds fingerprints with the same ``pattern`` under one ``mask``. The bits are split into
    ``max_distance + 1`` parts, so two matching fingerprints agree on at least one whole part. An oversized shard,
    caused by a large corpus or skew from near duplicates, is split the same way on the bits that still vary in it.
    """
    parts = config.max_distance + 1
    # A shard above this size has more varying bits than there are parts, so every split makes progress.
    max_shard_size = max(config.shard_size, 2**parts)
    initial_masks = comma_separated(
        f"{mask}L" for mask in _refine_masks(np.array([-1]), parts)[0]
    )
    pending = fingerprints.withColumn("masks", F.expr(f"array({initial_masks})"))
    completed = []
    while True:
        exploded = pending.selectExpr("fingerprint", "explode(masks) AS mask")
        assigned = exploded.selectExpr("*", "fingerprint & mask AS pattern")
        if completed:
            assigned = materialize(assigned.distinct())
        shard_stats = assigned.groupBy(*SHARD_KEY).agg(
            *named_columns(
                size="count(*)", varying="bit_or(fingerprint) ^ bit_and(fingerprint)"
            )
        )
        oversized = materialize(
            shard_stats.filter(f"size > {max_shard_size}").drop("size")
        )
        if oversized.isEmpty():
            return union_all([*completed, assigned])
        splits = map_batches(
            oversized,
            partial(_split_batches, parts),
            "mask long, pattern long, masks array<long>",
        )
        with_splits = join_lookups(
            assigned, [Lookup(materialize(splits), SHARD_KEY)], "fingerprint"
        )
        completed.append(with_splits.filter("masks IS NULL").drop("masks"))
        pending = with_splits.filter("masks IS NOT NULL")


def _refine_masks(varying_bits: np.ndarray, parts: int) -> np.ndarray:
    """Return ``parts`` masks per shard, each covering its constant bits and every ``parts``-th varying bit."""
    remaining = varying_bits.astype(np.int64).view(np.uint64)
    masks = np.repeat(~remaining[:, None], parts, axis=1)
    for i in range(64):
        lowest_bit = remaining & (~remaining + np.uint64(1))
        masks[:, i % parts] |= lowest_bit
        remaining ^= lowest_bit
    return masks.view(np.int64)


def _split_batches(parts: int, batches: Batches) -> Batches:
    for batch in batches:
        masks = _refine_masks(batch["varying"].to_numpy(), parts)
        mask_lists = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * parts, masks.ravel()
        )
        yield batch.drop_columns(["varying"]).append_column("masks", mask_lists)


def _search_shards(max_distance: int, batches: Batches) -> Batches:
    """Find matches in rows sorted by shard. Each batch's last shard is buffered, as it may continue in the next."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        shard_numbers = _shard_numbers(rows)
        last_shard_start = int(np.searchsorted(shard_numbers, shard_numbers[-1]))
        buffered = [rows.slice(last_shard_start)]
        if last_shard_start:
            yield _link_similar_fingerprints(
                rows.slice(0, last_shard_start), max_distance
            )
    yield from (_link_similar_fingerprints(rows, max_distance) for rows in buffered)


def _shard_numbers(rows: pa.RecordBatch) -> np.ndarray:
    masks, patterns = (rows[name].to_numpy() for name in SHARD_KEY)
    return np.cumsum(
        np.append(False, (masks[1:] != masks[:-1]) | (patterns[1:] != patterns[:-1]))
    )


def _link_similar_fingerprints(
    rows: pa.RecordBatch, max_distance: int
) -> pa.RecordBatch:
    fingerprints = rows["fingerprint"].to_numpy()
    nodes, row_to_node = np.unique(fingerprints, return_inverse=True)
    pairs = GrayIndex(fingerprints.view(np.uint64), _shard_numbers(rows)).close_pairs(
        max_distance
    )
    return contract_to_stars(
        nodes, ((row_to_node[left], row_to_node[right]) for left, right in pairs)
    )
