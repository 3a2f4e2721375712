"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.ml.linalg import DenseVector

from dockline.errors import MissingClassError
from dockline.llm import boosting
from dockline.llm.pii import find_pii, fit_pii, redact_pii
from dockline.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    build_documents,
    get_physical_plan,
    uses_python_workers,
    read_sample_rows,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]
    return 14 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0


def brute_force(text):
    formats = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    )
    spans = [
        (kind, *match.span())
        for kind, regex, is_valid in formats
        for match in re.finditer(regex, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_strict_spans_match_brute_force_and_are_always_reported(
    spark, pii_model, sample_dir
):
    rng = random.Random(5)
    fragments = [
        "a",
        "b.c",
        "@",
        "_",
        ".",
        "-",
        " ",
        "+1",
        "(55)",
        "255.",
        "256.",
        "0001",
        "4111 1111 1111 1111",
        "😀",
    ]
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(200)] + [
        "a@b.c_d@e.f",
        "9" * 30 + ".1.1.1.1",
    ]
    texts += [text for _, text in read_sample_rows(sample_dir)]
    rows = find_pii(build_documents(spark, texts).repartition(4), pii_model).collect()
    assert {row.doc_id: list(map(tuple, row.strict)) for row in rows} == dict(
        enumerate(map(brute_force, texts))
    )
    assert all(
        set(row.strict) <= set(row.spans) and len(set(row.spans)) == len(row.spans)
        for row in rows
    )
    assert not any(
        row.spans for row in rows if not re.search("[0-9]{2}|@", texts[row.doc_id])
    )


def test_classifies_non_strict_candidates_by_format_and_context(spark, pii_model):
    expected = {
        "Write to ann [at] example [dot] org today": "Write to [PII] today",
        "Our office: (415) 555-0132.": "Our office: [PII].",
        "Please call 4155550132 now": "Please call [PII] now",
        "It came from 2001:db8::8a2e:37 again": "It came from [PII] again",
        "two 4111111111111111 5500005555555559 cards": "two [PII] [PII] cards",
        "﻿😀 bo@example.com﻿": "﻿😀 [PII]﻿",
    }
    non_pii_texts = [
        "Your order 4155550132 left",
        "on 2024-03-15 at 12:30:45",
        "on 10.0.1904.512",
        "ISBN 978-3-1614-8410-0",
    ]
    expected |= {text: text for text in non_pii_texts}
    assert dict(
        redact_pii(build_documents(spark, list(expected)), pii_model).collect()
    ) == dict(enumerate(expected.values()))


def test_number_failing_luhn_check_is_redacted_only_in_card_context(spark, pii_model):
    rng = random.Random(6)
    numbers = [
        number
        for number in (f"{rng.randrange(10**16):016d}" for _ in range(100))
        if not is_card(number)
    ]
    neutral_texts = [f"it was {number} again" for number in numbers]
    texts = neutral_texts + [f"my card {number} again" for number in numbers]
    expected = neutral_texts + ["my card [PII] again"] * len(numbers)
    assert dict(redact_pii(build_documents(spark, texts), pii_model).collect()) == dict(
        enumerate(expected)
    )


def test_ip_address_is_not_also_reported_as_phone_number(spark, pii_model):
    assert find_pii(
        build_documents(spark, ["from 129.38.82.176 today"]), pii_model
    ).first().spans == [("ip", 5, 18)]


def test_accuracy_on_unseen_examples(spark, pii_model):
    holdout = (
        generate_synthetic_examples(spark, 9_500)
        .subtract(generate_synthetic_examples(spark))
        .collect()
    )
    predicted_spans = dict(
        find_pii(build_documents(spark, [row.text for row in holdout]), pii_model)
        .drop("strict")
        .collect()
    )
    positive_ids = {doc_id for doc_id, row in enumerate(holdout) if row.spans}
    negative_ids = {
        doc_id
        for doc_id, row in enumerate(holdout)
        if not row.spans and not brute_force(row.text)
    }
    exact_matches = sum(
        holdout[doc_id].spans[0] in predicted_spans[doc_id] for doc_id in positive_ids
    )
    assert exact_matches >= 0.9 * len(positive_ids)
    assert sum(bool(predicted_spans[doc_id]) for doc_id in negative_ids) <= 0.05 * len(
        negative_ids
    )


def test_sql_margins_match_model_predictions(spark):
    features_df = spark.range(300, numPartitions=1).selectExpr(
        "array(sin(id), cos(7 * id)) AS features"
    )
    train_df = features_df.selectExpr(
        "*", "double(features[0] * features[1] > 0.1) AS label"
    )
    model = boosting.fit_trees(train_df, trees=3, depth=3)
    for features, margin in train_df.selectExpr(
        "features", boosting.margin_sql(model)
    ).head(40):
        assert margin == pytest.approx(model.predictRaw(DenseVector(features))[1])


def test_fit_requires_both_classes(spark):
    rows = [("call 415 555 0132", None), (None, None)]
    with pytest.raises(MissingClassError):
        fit_pii(
            spark.createDataFrame(
                rows,
                "text string, spans array<struct<kind string, start int, stop int>>",
            )
        )


def test_redacts_document_with_many_pii_spans(spark, pii_model):
    (row,) = redact_pii(
        build_documents(spark, ["é bo@example.com, " * 20_000]), pii_model
    ).collect()
    assert row.text == "é [PII], " * 20_000


def test_handles_edge_case_rows(odd_docs, no_docs, pii_model):
    actual = Counter(
        (row.doc_id, len(row.spans)) for row in find_pii(odd_docs, pii_model).collect()
    )
    assert actual == Counter((doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS)
    assert to_multiset(redact_pii(odd_docs, pii_model)) == to_multiset(odd_docs)
    assert find_pii(no_docs, pii_model).count() == 0


def test_redaction_avoids_python_workers_and_shuffles(spark, pii_model, tiny_dir):
    redacted_df = redact_pii(
        spark.read.parquet(f"{tiny_dir}/documents.parquet"), pii_model
    )
    assert not uses_python_workers(redacted_df) and "Exchange" not in get_physical_plan(
        redacted_df
    )
