"""Tests that check model metrics and cutoffs against hand-computed and brute-force results."""

from __future__ import annotations

import random
from decimal import Decimal

import pandas as pd
import pytest

from dockline.functions.risk import ErrorCosts
from dockline.operators import cutoffs, evaluation, roc
from dockline.plans import model_report
from dockline.queries.evaluation import approx_roc_auc
from dockline.queries.sql import reference_sql
from dockline.sources.releases import current_release
from dockline.sources.tables import read_table
from tests.brute_force import pairwise_auc
from tests.builders import to_sorted_tuples
from tests.compare import connect_duckdb


@pytest.fixture(scope="module")
def six_scores(spark):
    rows = [(1, 0.9), (1, 0.5), (0, 0.5), (1, 0.3), (0, 0.4), (0, 0.1)]
    return spark.createDataFrame(rows, "is_late int, p_late double")


@pytest.fixture(scope="module")
def shaped_scores():
    """Map one predictive ranking onto several score distributions that naive binning handles poorly."""
    rng = random.Random(7)
    transforms = {
        "even": lambda rank: rank,
        "tenths": lambda rank: round(rank, 1),
        "crowded": lambda rank: 0.5 + rank * 1e-9,
        "vanishing": lambda rank: rank**400,
        None: lambda rank: 1 - (1 - rank) ** 30,
    }
    ranks = [rng.random() for _ in range(600)]
    rows = [
        (name, int(rng.random() < rank), transform(rank))
        for name, transform in transforms.items()
        for rank in ranks
    ]
    return [*rows, ("one class", 1, 0.2), ("one class", 1, 0.8)]


def brute_force_auc_by_group(rows):
    groups = {name for name, _, _ in rows}
    return {
        group: pairwise_auc(*zip(*(row[1:] for row in rows if row[0] == group)))
        for group in groups
    }


def test_auc_gives_ties_half_credit_and_score_of_one_half_predicts_not_late(six_scores):
    metrics = evaluation.evaluate_scores(six_scores, []).first()
    assert metrics.roc_auc == pytest.approx(6.5 / 9)
    assert (metrics.tp, metrics.fp, metrics.fn, metrics.tn) == (1, 0, 2, 3)


def test_cutoff_is_inclusive_and_cost_ties_select_lowest_cutoff(six_scores):
    sweep_df = cutoffs.sweep_cutoffs(six_scores, [])
    assert to_sorted_tuples(
        sweep_df.where("threshold = 0.5"), *cutoffs.CONFUSION_COLUMNS, "total_cost"
    ) == [(2, 1, 1, 2, 175)]
    best_cutoff = cutoffs.select_min_cost_cutoff(sweep_df, []).first()
    assert (best_cutoff.threshold, best_cutoff.total_cost, best_cutoff.saving) == (
        Decimal("0.20"),
        50,
        125,
    )
    assert best_cutoff.saving_pct == pytest.approx(100 * 125 / 175)


def test_custom_error_costs_change_min_cost_cutoff(six_scores):
    sweep_df = cutoffs.sweep_cutoffs(
        six_scores, [], costs=ErrorCosts(false_alarm=100, missed_late=1)
    )
    assert to_sorted_tuples(
        cutoffs.select_min_cost_cutoff(sweep_df, []), "threshold", "total_cost"
    ) == [(Decimal("0.52"), 2)]


def test_auc_is_exact_for_any_score_distribution(harsh_spark, shaped_scores):
    scored = harsh_spark.createDataFrame(
        shaped_scores, "shape string, is_late int, p_late double"
    )
    auc_by_group = dict(
        roc.roc_auc(scored, ["shape"]).select("shape", "roc_auc").collect()
    )
    assert auc_by_group == pytest.approx(
        brute_force_auc_by_group(shaped_scores), abs=1e-12
    )


def test_approx_auc_is_within_tolerance_for_clustered_scores(spark, shaped_scores):
    scored = spark.createDataFrame(
        shaped_scores, "shape string, is_late int, p_late double"
    )
    auc_by_group = dict(
        roc.approx_roc_auc(scored, ["shape"]).select("shape", "approx_auc").collect()
    )
    assert auc_by_group == pytest.approx(
        brute_force_auc_by_group(shaped_scores), abs=0.005
    )


def test_approx_auc_per_market_matches_brute_force(spark, awkward_dir):
    lines = connect_duckdb(awkward_dir).sql(f"""
        SELECT (model_name, market), late::INT, p_late
        FROM ({reference_sql("scored_lines")}) JOIN dim_geography ON geography_key = order_geography_key
    """)
    auc_by_group = {
        row[:2]: row.approx_auc for row in approx_roc_auc(spark, awkward_dir).collect()
    }
    assert auc_by_group == pytest.approx(
        brute_force_auc_by_group(lines.fetchall()), abs=0.005
    )


def test_champion_selection_breaks_ties_by_name_and_ignores_null_auc(spark):
    def get_champions(*rows):
        flagged_df = evaluation.with_champion_flag(
            spark.createDataFrame(rows, "model_name string, roc_auc double")
        )
        return to_sorted_tuples(flagged_df.where("is_champion"), "model_name")

    assert get_champions(("ash", 0.7), ("Birch", 0.7), ("Alder", None)) == [("Birch",)]
    assert get_champions(("ash", None)) == []


def test_new_model_report_replaces_previous_report(
    spark, tiny_dir, awkward_dir, tmp_path
):
    for data_dir in (awkward_dir, tiny_dir):
        model_report.compare_logged_models(
            read_table(spark, data_dir, "score_log"), data_dir, str(tmp_path)
        )
    release = current_release(spark, str(tmp_path))
    report = model_report.read_model_report(release)
    comparison_rows = release.read(model_report.COMPARISON).collect()
    expected_metrics = {
        row.model_name: {"roc_auc": round(row.roc_auc, 4), "f1": round(row.f1, 4)}
        for row in comparison_rows
    }
    assert report["models"] == expected_metrics
    assert [report["champion"]] == [
        row.model_name for row in comparison_rows if row.is_champion
    ]
    assert pd.Timestamp(report["written_at"]) <= pd.Timestamp.now("UTC")
