"""End-to-end pipeline tests, from raw documents to token IDs. The injected toxic text and addresses are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dockline.llm import pii
from dockline.session import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text

TOXIC_SUFFIX = " You grumbling toad!"
CLEAN_DOCS = {seed: generate_text(seed, 60) for seed in range(100, 190)}
TOXIC_DOCS = {seed: generate_text(seed, 60) + TOXIC_SUFFIX for seed in range(200, 230)}
INJECTED_DOCS = {
    300: generate_text(300, 60) + TOXIC_SUFFIX,
    301: CLEAN_DOCS[100],
    302: CLEAN_DOCS[101].replace(" ", "  ").replace("k", "K"),
    303: generate_text(303, 2000),
    304: generate_text(303, 2000) + " more",
    305: f"{generate_text(305, 60)} {generate_text(999, 20)}",
    306: f"{generate_text(306, 60)} bo@example.com",
    307: None,
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS
    tables = {
        "documents": {
            "doc_id": list(texts),
            "text": list(texts.values()),
            "n_chars": [0] * len(texts),
        },
        "labels": {
            "doc_id": [*CLEAN_DOCS, *TOXIC_DOCS],
            "toxic": [0] * len(CLEAN_DOCS) + [1] * len(TOXIC_DOCS),
        },
        "benchmark": {"item_id": [1], "text": [generate_text(999, 20)]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(autouse=True)
def fit_only_once(monkeypatch, pii_model):
    monkeypatch.setattr(pii, "fit_pii", lambda annotated: pii_model)


def test_pipeline_applies_all_stages(spark, corpus_dir, library_ids):
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    expected_injected_docs = {
        303: INJECTED_DOCS[303],
        306: f"{generate_text(306, 60)} [PII]",
        307: "",
    }
    assert {row.doc_id: row.text for row in rows} == CLEAN_DOCS | expected_injected_docs
    assert all(
        np.frombuffer(row.ids, "<u4").tolist() == library_ids(row.text) for row in rows
    )


def test_redaction_updates_n_chars(spark, corpus_dir):
    docs = spark.createDataFrame(
        [(1, "bo@example.com é", 16), (2, None, 3)],
        "doc_id long, text string, n_chars long",
    )
    redacted_df = corpus_pipeline.redact_personal_data(spark, docs, corpus_dir)
    assert redacted_df.dtypes == docs.dtypes
    assert list(map(tuple, redacted_df.collect())) == [(1, "[PII] é", 7), (2, None, 3)]


@pytest.mark.parametrize(
    ("table", "survivors"), [("odd_docs", len(EDGE_CASE_ROWS) - 4), ("no_docs", 0)]
)
def test_all_stages_handle_edge_case_and_empty_tables(
    request, corpus_dir, table, survivors
):
    input_df = docs = request.getfixturevalue(table)
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(docs.sparkSession, docs, corpus_dir))
    assert docs.count() == survivors


def test_all_stages_handle_invalid_utf8(spark, corpus_dir, library_ids):
    # Deliberately malformed UTF-8: an invalid byte and a truncated multibyte sequence.
    invalid_utf8 = generate_text(400, 60).encode() + b" \xff ka \xe2\x82"
    rows = [
        (1, invalid_utf8),
        (2, invalid_utf8),
        (3, generate_text(999, 20).encode() + b" \xff"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text binary").selectExpr(
        "doc_id", "string(text) AS text"
    )
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
    (row,) = docs.collect()
    assert (row.doc_id, row.text) == (1, invalid_utf8.decode(errors="replace"))
    assert np.frombuffer(row.ids, "<u4").tolist() == library_ids(row.text)
