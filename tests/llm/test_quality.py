"""Tests for quality metrics against a brute-force reference, and for the label model against ground truth."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from dockline.llm import queries
from dockline.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    fit_label_model,
    score_quality,
    measure_quality,
    remove_low_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    build_documents,
    generate_text,
    uses_python_workers,
    read_sample_rows,
    with_conflicting_columns,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return doc_id, *counts, len(words) < 10 or 100 * n_repeat_words > 20 * len(words)


def test_metrics_match_brute_force(spark):
    rng = random.Random(8)
    fragments = ["a ", "É ", "#\n", "\n", "<b>\xa0", "\r"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(200)]
    assert to_multiset(
        score_quality(build_documents(spark, texts)), *BASE_COLUMNS
    ) == Counter(map(brute_force, range(200), texts))


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(9)
    accuracies = (0.95, 0.9, 0.8, 0.7, 0.55)
    vote_counts = Counter()
    for _ in range(40_000):
        true_label = GOOD if rng.random() < 0.7 else BAD
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        ]
        vote_counts[
            tuple(vote if rng.random() < 0.8 else ABSTAIN for vote in votes)
        ] += 1
    model = fit_label_model(vote_counts, len(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.right_on_bad == pytest.approx(accuracies, abs=0.03)


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    scored_df = queries.quality_verdicts(spark, sample_dir)
    assert to_multiset(scored_df, *BASE_COLUMNS) == Counter(
        brute_force(*row) for row in read_sample_rows(sample_dir)
    )
    predictions = dict(
        scored_df.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    labels = read_sample_rows(sample_dir, "labels", ("doc_id", "quality"))
    for label in (0, 1):
        is_correct = [
            predictions[doc_id] == label
            for doc_id, quality in labels
            if quality == label and doc_id in predictions
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct)


def test_keeps_clean_corpus_despite_single_rule_failure(spark):
    texts = [generate_text(0, 80).replace(".\n", "\n").rstrip(".")] + [
        generate_text(seed, 80) for seed in range(1, 100)
    ]
    scored_df = score_quality(build_documents(spark, texts))
    assert BAD in scored_df.filter("doc_id = 0").first().votes
    assert scored_df.filter("NOT kept").count() == 0


def test_handles_edge_case_rows(odd_docs, no_docs):
    scored_df = score_quality(odd_docs)
    assert not uses_python_workers(measure_quality(odd_docs))
    assert to_multiset(scored_df, *BASE_COLUMNS) == Counter(
        brute_force(*row) for row in EDGE_CASE_ROWS
    )
    assert scored_df.filter("kept IS NULL OR kept AND base_failed").count() == 0
    assert score_quality(no_docs).count() == 0


def test_filters_rows_with_duplicate_ids_independently(harsh_spark, no_docs):
    good_rows = [
        (seed % 30 or None, generate_text(seed, 80)) for seed in [*range(40), 1]
    ]
    docs = with_conflicting_columns(
        build_documents(
            harsh_spark, [*good_rows, (1, "too short"), (None, None), (2, "spam " * 50)]
        )
    )
    filtered_df = remove_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert to_multiset(filtered_df, "doc_id", "text") == Counter(good_rows)
    assert remove_low_quality(no_docs).count() == 0
