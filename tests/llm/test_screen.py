"""Tests for the Bloom filter that lets most documents skip the join with a large findings table."""

from __future__ import annotations

from collections import Counter

import pytest

from dockline.llm import screen
from dockline.llm.documents import TEXT_HASH
from dockline.session import materialize
from tests.llm.corpus import to_multiset, uses_python_workers

NUM_ROWS = 60_000


@pytest.fixture(scope="module")
def docs(harsh_spark):
    conflicting_columns = (
        f"'extra' AS `{name}`" for name in ("page", "bits", "place", "document", "a.b")
    )
    return harsh_spark.range(NUM_ROWS).selectExpr(
        *conflicting_columns, "int(nullif(id, 0)) AS doc_id", "string(id) AS text"
    )


def build_findings(docs, condition):
    return materialize(
        docs.filter(condition).selectExpr(
            "bigint(doc_id) AS doc_id", f"{TEXT_HASH} AS text_hash"
        )
    )


@pytest.mark.parametrize(
    ("rejects", "max_pages"),
    [
        ("false", 8),
        ("int(text) % 7 = 0", 8),
        ("int(text) % 7 = 0", 1),
        ("int(text) % 2 = 0", 1),
    ],
    ids=["no_findings", "roomy_filter", "crowded_filter", "too_many_for_a_filter"],
)
def test_removes_only_rejected_rows(docs, monkeypatch, rejects, max_pages):
    monkeypatch.setattr(screen, "MAX_PAGES", max_pages)
    filtered_df = screen.without(docs, build_findings(docs, rejects))
    assert filtered_df.dtypes == docs.dtypes and not uses_python_workers(filtered_df)
    assert Counter(filtered_df.collect()) == Counter(
        docs.filter(f"NOT ({rejects})").collect()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(docs):
    findings_df = build_findings(docs, "int(text) % 7 = 0")
    non_candidate_ids = to_multiset(
        screen.apply_with_bloom_filter(
            docs, findings_df, lambda candidates_df: candidates_df.limit(0)
        ),
        "doc_id",
    )
    assert not non_candidate_ids & to_multiset(findings_df, "doc_id")
    assert non_candidate_ids.total() >= 0.99 * (NUM_ROWS - findings_df.count())
