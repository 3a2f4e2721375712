"""Benchmark decontamination: find and remove test data that has leaked into training text.

The benchmark's word windows (n-grams) are hashed and broadcast. Every position in every document is looked up in
that set, hash matches are verified word by word, and only the matches are shuffled. Everything runs in the JVM.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null text has no
words, and a benchmark item without words produces no windows.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.functions.expressions import comma_separated, named_columns, quoted
from dockline.llm import screen, spans
from dockline.llm.documents import TEXT_HASH, document_join_condition, select_texts
from dockline.llm.expressions import let
from dockline.operators.joins import union_all
from dockline.session import materialize

# Alnum is ASCII-only in Java. The equivalent negated class of separators is several times slower.
WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for contamination detection.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. A document is
    contaminated when matching windows cover at least ``percent`` percent of its words. If the windows exceed
    ``max_broadcast_bytes``, they are split into shards of that size and the documents are scanned once per shard.
    """

    window_words: int = 13
    percent: int = 5
    max_broadcast_bytes: int = 128 * 1024 * 1024


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Measure each document's overlap with the ``benchmark`` items (``item_id``, ``text``).

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (number of words in any matching window), ``hit_words``
    (those words as spans of word indices), ``item_ids`` (sorted as strings) and ``contaminated``. Rows are
    deduplicated by ID and text, and a null ID is treated like any other. An item with a null ID still matches but
    is omitted from ``item_ids``. Extra columns are ignored, and an empty benchmark matches nothing.
    """
    windows = materialize(_build_benchmark_windows(benchmark, config.window_words))
    total_bytes, window_lengths = windows.selectExpr(
        "coalesce(sum(bytes), 1)", "collect_set(size(window))"
    ).first()
    num_shards = math.ceil(total_bytes / config.max_broadcast_bytes)
    shard_matches = [
        _match_windows(
            docs,
            windows.filter(f"pmod(key, {num_shards}) = {shard}"),
            sorted(window_lengths) or [1],
        )
        for shard in range(num_shards)
    ]
    # Materialize each shard's matches so that only one shard is in memory at a time.
    matches = (
        shard_matches[0]
        if num_shards == 1
        else union_all(map(materialize, shard_matches))
    )
    matches_by_doc = matches.groupBy("doc_id", "text_hash", "n_words").agg(
        *named_columns(
            hits="collect_set(hit)",
            item_ids="sort_array(array_distinct(flatten(collect_set(item_ids))))",
        )
    )
    with_spans = matches_by_doc.withColumn(
        "hit_words", F.expr(spans.merge_spans("hits"))
    )
    with_counts = with_spans.withColumn(
        "n_hit", F.expr(spans.total_length("hit_words"))
    )
    is_contaminated = named_columns(
        contaminated=f"n_hit > 0 AND 100 * n_hit >= {config.percent} * n_words"
    )
    return with_counts.select(
        "doc_id",
        "text_hash",
        "n_words",
        "n_hit",
        "hit_words",
        "item_ids",
        *is_contaminated,
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the uncontaminated rows unchanged. Each row is evaluated on its own text, regardless of its ID."""
    report = find_contamination(docs, benchmark, config)
    return screen.without(
        docs, materialize(report.filter("contaminated").select("doc_id", "text_hash"))
    )


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return all rows with matched word spans removed from ``text``. Other texts and columns are unchanged."""
    report = find_contamination(docs, benchmark, config)
    matches = materialize(
        report.filter("n_hit > 0").select("doc_id", "text_hash", "hit_words")
    )
    return screen.apply_with_bloom_filter(
        docs, matches, partial(_remove_matched_words, matches)
    )


def _remove_matched_words(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Remove the ``hit_words`` spans listed in ``found`` from the corresponding documents."""
    nested_docs = docs.select("doc_id", "text", F.struct("*").alias("document"))
    char_span = "named_struct('start', places[run.start].start, 'stop', places[run.stop - 1].stop)"
    word_spans = spans.find_matches("text", spans.Pattern("word", WORD_PATTERN))
    matched_char_spans = let(
        f"transform(hit_words, run -> {char_span})", places=word_spans
    )
    cleaned_text = F.expr(
        f"if(hit_words IS NULL, text, {spans.replace_spans('text', matched_char_spans, '')})"
    )
    joined = nested_docs.join(
        found, document_join_condition(nested_docs, found), "left"
    )
    return joined.select(
        F.col("document").withField("text", cleaned_text).alias("document")
    ).select("document.*")


def _tokenize_words(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``words`` and their ``hashes``. ``lower`` is faster, but only correct for ASCII text."""
    translated = (
        f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    lowercased = f"if(octet_length(text) = length(text), lower(text), {translated})"
    tokenized = df.withColumn(
        "words", F.expr(f"regexp_extract_all({lowercased}, {quoted(WORD_PATTERN)}, 0)")
    )
    return tokenized.withColumn(
        "hashes", F.expr("transform(words, word -> xxhash64(word))")
    ).drop("text")


def _window_key(length: int) -> str:
    """Return SQL that hashes ``length`` words starting at ``position``, or fewer at the end of a text."""
    return f"xxhash64({comma_separated(f'get(hashes, position + {offset})' for offset in range(length))})"


def _build_benchmark_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """Return each distinct window with its join key, item IDs and a conservative estimate of its hash table bytes."""
    items = _tokenize_words(
        benchmark.selectExpr("string(item_id) AS item_id", "string(text) AS text")
    )
    start_positions = F.expr(
        f"explode(sequence(0, greatest(size(words) - {length}, 0)))"
    )
    exploded = items.filter("size(words) > 0").withColumn("position", start_positions)
    windows = exploded.groupBy(
        *named_columns(
            key=_window_key(length), window=f"slice(words, position + 1, {length})"
        )
    ).agg(F.collect_set("item_id").alias("item_ids"))
    estimated_bytes = "aggregate(concat(window, item_ids), 128L, (bytes, word) -> bytes + 16 + octet_length(word))"
    return windows.withColumn("bytes", F.expr(estimated_bytes))


def _match_windows(
    docs: DataFrame, windows: DataFrame, window_lengths: Sequence[int]
) -> DataFrame:
    """Return one row per verified window match, and at least one row per document."""
    tokenized = _tokenize_words(
        select_texts(docs).withColumn("text_hash", F.expr(TEXT_HASH))
    )
    exploded = tokenized.selectExpr(
        "*", "posexplode_outer(hashes) AS (position, own_hash)"
    )
    with_keys = exploded.withColumn(
        "keys", F.expr(f"array({comma_separated(map(_window_key, window_lengths))})")
    )
    probes = with_keys.withColumn("probe", F.explode_outer("keys"))
    join_condition = F.expr(
        "probe = key AND slice(words, position + 1, size(window)) = window"
    )
    return (
        probes.join(F.broadcast(windows), join_condition, "left")
        .filter("key IS NOT NULL OR coalesce(position, 0) = 0")
        .select(
            "doc_id",
            "text_hash",
            "item_ids",
            *named_columns(
                n_words="bigint(size(words))",
                hit="if(key IS NULL, NULL, named_struct('start', position, 'stop', position + size(window)))",
            ),
        )
    )
