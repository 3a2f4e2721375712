"""Tests for benchmark decontamination against brute-force and SQL reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import pytest

from dockline.llm import queries, sql
from dockline.llm.decontamination import (
    OverlapConfig,
    find_contamination,
    remove_benchmark_spans,
    remove_contaminated,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    build_documents,
    get_physical_plan,
    generate_text,
    uses_python_workers,
)


def build_benchmark(spark, items):
    return build_documents(spark, items).withColumnRenamed("doc_id", "item_id")


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        ngram_size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words) if ngram_size else 0):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    item_ids = tuple(sorted(map(str, matched_ids - {None})))
    return (
        len(words),
        len(matched_positions),
        item_ids,
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def collect_findings(report_df):
    rows = report_df.collect()
    return Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in rows
    )


@pytest.mark.parametrize(
    "overlap",
    [OverlapConfig(), OverlapConfig(max_broadcast_bytes=10_000)],
    ids=["one_set", "shards"],
)
def test_variable_length_ngrams_match_brute_force(spark, overlap):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["a", "B,", "é", "É"], k=rng.randint(0, 200)))
        for _ in range(60)
    ]
    items = [
        (length, " ".join(texts[length].split()[:length])) for length in range(4, 20)
    ]
    report_df = find_contamination(
        build_documents(spark, texts), build_benchmark(spark, items), overlap
    )
    assert collect_findings(report_df) == Counter(
        (doc_id, *brute_force_contamination(text, items))
        for doc_id, text in enumerate(texts)
    )


def test_removes_documents_at_five_percent_overlap(spark):
    docs = build_documents(spark, ["Leak " + "x " * 19, "leak " + "x " * 20, "x"])
    assert to_multiset(
        remove_contaminated(docs, build_benchmark(spark, ["LEAK!"])), "doc_id"
    ) == Counter([(1,), (2,)])


def test_span_removal_preserves_surrounding_text(spark):
    docs = build_documents(
        spark, ["😀 before: Two, words; after two words", "two other words", None]
    )
    cleaned_df = remove_benchmark_spans(docs, build_benchmark(spark, ["two words"]))
    assert dict(cleaned_df.collect()) == {
        0: "😀 before: ; after ",
        1: "two other words",
        2: None,
    }


def test_handles_edge_case_rows(odd_docs):
    items = [
        (10, generate_text(1, 20)),
        (9, generate_text(1, 20)),
        (9, generate_text(4, 30)),
        (None, generate_text(3, 60)),
        (1, None),
        (2, "?!"),
    ]
    benchmark_df = build_benchmark(odd_docs.sparkSession, items)
    expected = {row: brute_force_contamination(row[1], items) for row in EDGE_CASE_ROWS}
    assert collect_findings(find_contamination(odd_docs, benchmark_df)) == Counter(
        (row[0], *finding) for row, finding in expected.items()
    )
    filtered_df = remove_contaminated(odd_docs, benchmark_df)
    cleaned_df = remove_benchmark_spans(odd_docs, benchmark_df)
    assert filtered_df.columns == cleaned_df.columns == odd_docs.columns
    assert to_multiset(filtered_df, "doc_id", "text") == Counter(
        row for row in EDGE_CASE_ROWS if not expected[row][-1]
    )
    remaining_word_counts = Counter(
        (row.doc_id, len(tokenize_words(row.text))) for row in cleaned_df.collect()
    )
    assert remaining_word_counts == Counter(
        (row[0], expected[row][0] - expected[row][1]) for row in EDGE_CASE_ROWS
    )


def test_handles_empty_tables(spark, no_docs):
    assert find_contamination(no_docs, build_benchmark(spark, ["a b"])).count() == 0
    assert (
        remove_contaminated(
            build_documents(spark, ["a b"]), build_benchmark(spark, [])
        ).count()
        == 1
    )


def test_query_matches_sql_and_uses_broadcast_joins(spark, tiny_dir):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{tiny_dir}/{table}.parquet").create_view(table)
    result_df = queries.benchmark_contamination(spark, tiny_dir)
    assert not uses_python_workers(result_df)
    assert "BroadcastHashJoin" in get_physical_plan(
        result_df
    ) and "SortMergeJoin" not in get_physical_plan(result_df)
    assert_same_rows(
        result_df.toArrow(),
        connection.sql(sql.BENCHMARK_CONTAMINATION).to_arrow_table(),
    )
