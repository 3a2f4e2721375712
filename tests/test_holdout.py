"""Tests that the train/test split is exact, stratified and deterministic."""

from __future__ import annotations

import math

import pytest

from dockline.operators.holdout import choose_holdout
from dockline.queries.features import standard_scale, stratified_split
from tests.builders import to_sorted_tuples


def build_labelled_rows(spark, row_count, late_count):
    return spark.range(row_count).selectExpr(
        "id * 3 AS order_item_id", f"int(id < {late_count}) AS is_late"
    )


@pytest.mark.parametrize(
    ("rows", "late_rows"),
    [(0, 0), (1, 1), (2, 1), (7, 0), (101, 3), (300_001, 100_000)],
)
def test_holdout_is_stratified_twenty_percent_sample(spark, rows, late_rows):
    lines = build_labelled_rows(spark, rows, late_rows)
    test_df = choose_holdout(lines).test(lines)
    test_count, late_test_count = test_df.selectExpr(
        "count(*)", "count_if(is_late = 1)"
    ).first()
    assert test_count == math.ceil(rows / 5)
    assert abs(late_test_count - test_count * late_rows / max(rows, 1)) < 1


def test_split_depends_on_seed_but_not_row_order(spark):
    lines = build_labelled_rows(spark, 5000, 2000)
    assert choose_holdout(lines) == choose_holdout(lines.repartition(7))
    assert to_sorted_tuples(choose_holdout(lines).test(lines)) != to_sorted_tuples(
        choose_holdout(lines, seed=1).test(lines)
    )


def test_appending_lines_does_not_leak_training_rows_into_test_set(spark):
    lines = build_labelled_rows(spark, 500, 200)
    extended_lines = build_labelled_rows(spark, 900, 200)
    holdout = choose_holdout(lines)
    assert holdout.train(lines).intersect(holdout.test(extended_lines)).isEmpty()


def test_split_covers_all_usable_lines_and_ignores_id_order(spark, sample_dir):
    assignments = to_sorted_tuples(
        stratified_split(spark, sample_dir), "order_item_id", "split"
    )
    assert [(line_id,) for line_id, _ in assignments] == to_sorted_tuples(
        standard_scale(spark, sample_dir), "order_item_id"
    )
    lower_half = [split_name for _, split_name in assignments[: len(assignments) // 2]]
    assert 0.18 < lower_half.count("test") / len(lower_half) < 0.22
