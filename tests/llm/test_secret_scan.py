"""Tests for secret scanning. All keys, tokens and passwords are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from dockline.llm import queries
from dockline.llm.randomness import ALPHABETS, infer_alphabet, p_value
from dockline.llm.secret_scan import compute_fdr_cutoffs, find_secrets, redact_secrets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    build_documents,
    uses_python_workers,
    read_sample_rows,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
NOUNS = (
    "Account",
    "Balance",
    "Request",
    "Handler",
    "Factory",
    "Service",
    "Message",
    "Provider",
    "Session",
    "Update",
)


def brute_force_secret_spans(text):
    formats = (
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    spans = [
        (kind, *match.span())
        for kind, regex, group, min_length in formats
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_p_values(spark, values):
    df = build_documents(spark, values).selectExpr(
        "text", f"{infer_alphabet('text')} AS alphabet"
    )
    return [p for (p,) in df.selectExpr(p_value("text", "alphabet")).collect()]


def test_known_formats_match_brute_force(spark):
    rng = random.Random(2)
    fragments = [
        "token",
        "API_KEY",
        "paſſwd",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "A1B2C3D4",
        "0123456789ab",
        "abcde",
        "😀",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(200)] + [
        "token=token: abcdefgh"
    ]
    actual = {
        row.doc_id: list(map(tuple, row.known))
        for row in find_secrets(build_documents(spark, texts)).collect()
    }
    assert actual == {
        doc_id: brute_force_secret_spans(text) for doc_id, text in enumerate(texts)
    }
    assert {kind for spans in actual.values() for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_flags_random_strings_but_not_identifiers(spark):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 90)))
        for alphabet in ALPHABETS.values()
        for _ in range(40)
    ]
    identifiers = [
        "get" + "".join(rng.sample(NOUNS, rng.randint(4, 6))) + "V2" for _ in range(300)
    ]
    findings_df = find_secrets(
        build_documents(
            spark, [f"see {candidate} here" for candidate in keys + identifiers]
        )
    )
    flagged_ids = [
        row.doc_id
        for row in findings_df.collect()
        if any(span.kind == "random" for span in row.spans)
    ]
    assert sum(doc_id < len(keys) for doc_id in flagged_ids) >= 0.95 * len(keys)
    assert sum(doc_id >= len(keys) for doc_id in flagged_ids) <= 0.1 * len(identifiers)


def test_p_values_of_random_strings_are_roughly_uniform(spark):
    rng = random.Random(4)
    p_values = compute_p_values(
        spark, ["".join(rng.choices(ALPHABETS["base62"], k=40)) for _ in range(1000)]
    )
    for alpha in (0.05, 0.5):
        assert sum(p <= alpha for p in p_values) / len(p_values) == pytest.approx(
            alpha, abs=0.05
        )


def test_non_random_patterns_have_low_p_values(spark):
    skewed = "0f0ff00f" * 6
    ascending = "0123456789abcdef" * 4
    alternating = "08192a3b4c5d6e7f" * 4
    assert max(compute_p_values(spark, [skewed, ascending, alternating])) < 1e-4


def test_fdr_cutoffs_use_step_up_procedure_per_length_class(spark):
    p_values_by_class = {
        4: [0.0009, 0.028, 0.029, 0.2, 0.9],
        5: [0.03, 0.5, 0.6],
        6: [0.0],
    }
    rows = [
        ([(length_class, p) for p in p_values],)
        for length_class, p_values in p_values_by_class.items()
    ]
    candidates_df = spark.createDataFrame(
        rows, "candidates array<struct<length_class int, p double>>"
    )
    assert compute_fdr_cutoffs(candidates_df, 0.055) == {
        4: pytest.approx(0.03, abs=0.001),
        6: pytest.approx(1e-20),
    }


def test_overlapping_secrets_get_one_placeholder(spark):
    docs = build_documents(
        spark,
        [
            "é token = 'c0ffee0ddba11f005ba11dec0de5' or Zq8Lr2Vx9Kt4Bn7Wm1Ys5Hd3Pc6Ja0",
            None,
        ],
    )
    redacted_df = redact_secrets(docs)
    assert dict(redacted_df.collect()) == {0: "é [SECRET]' or [SECRET]", 1: None}


def test_redacts_key_in_url_path(spark):
    docs = build_documents(
        spark, ["https://example.com/incoming-hooks/Zq8Lr2Vx9Kt4Bn7Wm1Ys5Hd3/post"]
    )
    assert (
        redact_secrets(docs).first().text
        == "https://example.com/incoming-hooks/[SECRET]/post"
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    actual = Counter(
        (row.doc_id, *map(tuple, row.spans)) for row in find_secrets(odd_docs).collect()
    )
    assert actual == Counter(
        (doc_id, *brute_force_secret_spans(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    redacted_df = redact_secrets(odd_docs)
    assert redacted_df.columns == odd_docs.columns and not uses_python_workers(
        redacted_df
    )
    assert to_multiset(redacted_df, "text") == Counter(
        ("[SECRET]" if brute_force_secret_spans(text) else text,)
        for _, text in EDGE_CASE_ROWS
    )
    assert find_secrets(no_docs).count() == redact_secrets(no_docs).count() == 0


def test_query_reports_every_sample_document(spark, sample_dir):
    expected = Counter()
    for doc_id, text in read_sample_rows(sample_dir):
        known_spans = brute_force_secret_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in known_spans).encode()
        ).hexdigest()
        expected[
            doc_id,
            *(
                sum(span[0] == kind for span in known_spans)
                for kind in ("assign", "access", "hex")
            ),
            digest,
        ] += 1
    assert (
        to_multiset(queries.secret_spans(spark, sample_dir).drop("spans")) == expected
    )
