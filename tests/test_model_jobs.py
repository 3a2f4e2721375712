"""Tests for the training, analysis and scoring jobs, which share a saved model."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from dockline.operators import features
from dockline.plans import analysis, scoring
from dockline.plans.model_report import read_model_report
from dockline.queries import models
from dockline.queries.features import scenario_features
from dockline.sources.warehouse import open_warehouse
from tests.brute_force import mode_baseline_auc


@pytest.fixture(scope="module")
def metrics(spark, sample_dir):
    return models.late_model_training(spark, sample_dir).collect()


@pytest.fixture(scope="module")
def winner(metrics):
    (best_metrics,) = (row for row in metrics if row.is_best)
    return best_metrics


@pytest.fixture(scope="module")
def usable(spark, sample_dir):
    return features.usable_lines(open_warehouse(spark, sample_dir))


def test_both_models_are_evaluated_on_same_20_percent_test_set(metrics, winner, usable):
    lines_pdf = usable.toPandas()
    assert {row.model_name for row in metrics} == {"logistic", "boosted_trees"}
    assert winner.roc_auc == max(row.roc_auc for row in metrics)
    for row in metrics:
        assert (
            row.test_rows
            == math.ceil(len(lines_pdf) / 5)
            == len(lines_pdf) - row.train_rows
        )
        assert (row.tn + row.fp + row.fn + row.tp, row.tp + row.fn) == (
            row.test_rows,
            winner.tp + winner.fn,
        )
        assert row.roc_auc > mode_baseline_auc(lines_pdf, lines_pdf) - 0.03


def test_threshold_cost_sweep_covers_test_set(spark, sample_dir, winner):
    sweep_pdf = (
        models.late_model_analysis(spark, sample_dir)
        .toPandas()
        .set_index("threshold")
        .sort_index()
    )
    assert list(sweep_pdf.index) == [Decimal(value) / 100 for value in range(20, 81, 2)]
    assert set(sweep_pdf.test_rows) == {winner.test_rows}
    assert (sweep_pdf.tp[Decimal("0.5")], sweep_pdf.fp[Decimal("0.5")]) == (
        winner.tp,
        winner.fp,
    )
    assert sweep_pdf.tp.is_monotonic_decreasing and sweep_pdf.fp.is_monotonic_decreasing
    assert (
        sweep_pdf.saving == sweep_pdf.total_cost[Decimal("0.5")] - sweep_pdf.total_cost
    ).all()
    assert list(sweep_pdf.index[sweep_pdf.is_cheapest]) == [
        sweep_pdf.total_cost.idxmin()
    ]


def test_shipping_mode_or_scheduled_days_is_most_important_feature(
    spark, sample_dir, winner
):
    ranking = sorted(models.permutation_importance(spark, sample_dir).collect())
    assert [(row.position, row.test_rows) for row in ranking] == [
        (rank, winner.test_rows) for rank in range(1, 13)
    ]
    assert ranking[0].feature in ("shipping_mode_name", "days_for_shipping_scheduled")
