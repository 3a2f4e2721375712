"""Tests for the toxicity classifier. The toxic phrases and labels are synthetic."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dockline.llm import ngrams, queries
from dockline.llm.toxicity import Training, fit_toxicity, remove_toxic, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    build_documents,
    generate_text,
    read_sample_rows,
)

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_text(seed, 40) + (" You grumbling toad!" if seed % 4 == 0 else "")
        for seed in range(200)
    ]
    labels = spark.createDataFrame(
        [(seed, int(seed % 4 == 0)) for seed in range(200)], LABEL_SCHEMA
    )
    return fit_toxicity(
        build_documents(spark, texts), labels, Training(max_examples=150)
    )


@pytest.mark.parametrize("block_chars", [5, 64, 2**18])
def test_ngram_counts_match_brute_force_for_any_block_size(monkeypatch, block_chars):
    monkeypatch.setattr(ngrams, "BLOCK_CHARS", block_chars)
    texts = ["", "a", "ABab\nabab 😀😀", generate_text(1, 12), ""]
    actual = ngrams.count_ngrams(pa.array(texts), range(3, 6))
    for row_index, text in enumerate(texts):
        padded = f" {text} ".lower().replace("\n", " ")
        expected = Counter(
            padded[start : start + size]
            for size in (3, 4, 5)
            for start in range(len(padded) - size + 1)
        )
        assert sorted(actual.counts[actual.rows == row_index]) == sorted(
            expected.values()
        )


def test_features_are_scaled_by_log_count_ratios(spark):
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 0), (3, 0)], LABEL_SCHEMA)
    fitted_model = fit_toxicity(build_documents(spark, ["x", "y", "y", "y"]), labels)
    assert sorted(fitted_model.features.ratios) == pytest.approx(
        [math.log(2 / 6), math.log(6 / 2)]
    )


def test_remove_toxic_drops_only_toxic_documents(spark, model):
    insult = " you GRUMBLING toad!"
    texts = [
        generate_text(900, 40),
        generate_text(901, 40) + insult,
        generate_text(902, 60_000),
        generate_text(903, 60_000) + insult * 1500,
        "",
        None,
    ]
    assert sorted(
        row.doc_id
        for row in remove_toxic(build_documents(spark, texts), model).collect()
    ) == [0, 2, 4, 5]


def test_learns_minority_class_from_small_sample(spark):
    texts = [
        generate_text(seed, 20) + (" You grumbling toad!" if seed < 12 else "")
        for seed in range(6000)
    ]
    labels = spark.range(6000).selectExpr("id AS doc_id", "int(id < 12) AS toxic")
    fitted_model = fit_toxicity(
        build_documents(spark, texts), labels, Training(max_examples=60)
    )
    unseen_texts = [
        generate_text(6999, 20) + " You grumbling toad!",
        *(generate_text(seed, 20) for seed in range(7000, 7050)),
    ]
    assert to_multiset(
        remove_toxic(build_documents(spark, unseen_texts), fitted_model), "text"
    ) == Counter((text,) for text in unseen_texts[1:])


def test_stratified_sampling_preserves_base_rate(spark):
    labels = spark.range(1000).selectExpr("id AS doc_id", "int(id < 50) AS toxic")
    docs = build_documents(spark, ["the same text"] * 1000)
    fitted_model = fit_toxicity(docs, labels, Training(max_examples=40))
    assert score_toxicity(docs, fitted_model).first().score == pytest.approx(
        0.05, abs=1e-3
    )


def test_predicts_holdout_without_label_leakage(spark, sample_dir, tmp_path):
    scores = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    labels = dict(read_sample_rows(sample_dir, "labels", ("doc_id", "toxic")))
    holdout_results = [
        (scores[doc_id].predicted, toxic)
        for doc_id, toxic in labels.items()
        if scores[doc_id].held_out
    ]
    assert np.mean([predicted == toxic for predicted, toxic in holdout_results]) >= 0.95
    assert np.mean([predicted for predicted, toxic in holdout_results if toxic]) >= 0.6

    flipped_labels = [
        toxic ^ scores[doc_id].held_out for doc_id, toxic in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    retrained_scores = dict(
        queries.toxicity_scores(spark, str(tmp_path))
        .select("doc_id", "score")
        .collect()
    )
    assert retrained_scores == pytest.approx(
        {doc_id: row.score for doc_id, row in scores.items()}
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, model):
    scores = score_toxicity(odd_docs, model).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in scores)
    assert to_multiset(remove_toxic(odd_docs, model)) == to_multiset(odd_docs)
    assert score_toxicity(no_docs, model).count() == 0


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 1 / 3),
        ([(6, 0), (7, None), (None, 1), (2, 7)], 1 / 5),
        ([(6, 1), (6, 0), (1, 1)], 5 / 7),
    ],
    ids=["none", "only_clean", "only_toxic"],
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(odd_docs, labels, score):
    fitted_model = fit_toxicity(
        odd_docs, odd_docs.sparkSession.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert [
        row.score for row in score_toxicity(odd_docs, fitted_model).collect()
    ] == pytest.approx([score] * len(EDGE_CASE_ROWS))
