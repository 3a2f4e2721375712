"""Tests that validate fitted models against an exact solver and on holdout data."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockline.errors import MissingClassError
from dockline.operators import classifiers, encoding, experiments, importance
from dockline.operators.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    usable_lines,
)
from dockline.operators.holdout import choose_holdout
from dockline.queries import models
from dockline.session import materialize
from dockline.sources.warehouse import open_warehouse
from tests.brute_force import ExactLogistic, mode_baseline_auc, pairwise_auc
from tests.builders import to_sorted_tuples


@pytest.fixture(scope="module")
def usable(spark, sample_dir):
    """Return the sample's usable order lines, with order year and train/test split, as a pandas DataFrame."""
    lines = usable_lines(open_warehouse(spark, sample_dir), (*FEATURES, "order_year"))
    return choose_holdout(lines).assign(lines).toPandas().set_index("order_item_id")


@pytest.fixture(scope="module")
def toy_lines(spark):
    """Build order lines whose label depends on shipping mode and weakly on sales; all other features are constant."""
    columns = dict.fromkeys(NUMERIC_FEATURES, "0.1") | dict.fromkeys(
        CATEGORICAL_FEATURES, "''"
    )
    columns |= {
        "shipping_mode_name": "if(id % 2 = 0, 'Air', 'it\\'s = \\\\')",
        "sales": "id % 50",
    }
    label_expr = "int(pmod(hash(id), 100) < if(id % 2 = 0, 60, 5) + id % 50 / 2)"
    feature_exprs = (f"{value} AS {name}" for name, value in columns.items())
    return materialize(
        spark.range(300).selectExpr(
            "id AS order_item_id", *feature_exprs, f"{label_expr} AS is_late"
        )
    )


@pytest.fixture(scope="module")
def toy_examples(toy_lines):
    return classifiers.prepare_training_set(toy_lines)


@pytest.fixture(scope="module")
def toy_model(toy_examples):
    return classifiers.fit_logistic(toy_examples)


def split_train_test(lines):
    return lines[lines.split == "train"], lines[lines.split == "test"]


def test_constant_numeric_features_and_unseen_categories_encode_as_zero(
    toy_lines, toy_examples
):
    encoder = toy_examples.encoder
    line = toy_lines.where("order_item_id = 0").replace(
        "Air", "Sea", "shipping_mode_name"
    )
    encoded_features = dict(
        zip(
            encoder.slot_names,
            encoder.pipeline.transform(line)
            .first()[encoding.FEATURES_COLUMN]
            .toArray(),
        )
    )
    assert {name: value for name, value in encoded_features.items() if value} == {
        "sales": pytest.approx(-24.5 / np.arange(50).std()),
        **{f"{name}=": 1 for name in CATEGORICAL_FEATURES[1:]},
    }


def test_unseen_category_scores_match_exact_solver(toy_lines, toy_model):
    scored = classifiers.with_probability(
        toy_lines.replace("Air", "Sea", "shipping_mode_name"), toy_model
    ).toPandas()
    reference_model = ExactLogistic(toy_lines.toPandas())
    assert scored.p_late.to_numpy() == pytest.approx(
        reference_model.probabilities(scored), abs=0.005
    )


def test_constant_feature_has_zero_coefficient(toy_examples, toy_model):
    row = (
        classifiers.coefficient_table(toy_examples, toy_model)
        .where("term = 'is_international'")
        .first()
    )
    assert (row.support, row.coefficient, row.odds_ratio) == (300, 0, 1)


@pytest.mark.parametrize("kept", ["is_late = 0", "is_late = 1", "false"])
def test_training_requires_both_classes(toy_lines, kept):
    with pytest.raises(MissingClassError, match="late and not-late"):
        classifiers.prepare_training_set(toy_lines.where(kept))


def test_logistic_scores_match_exact_solver(spark, sample_dir, usable):
    scored = (
        models.train_logistic(spark, sample_dir)
        .toPandas()
        .set_index("order_item_id")
        .loc[usable.index]
    )
    assert scored.split.equals(usable.split)
    assert scored.p_late.to_numpy() == pytest.approx(
        ExactLogistic(split_train_test(usable)[0]).probabilities(usable), abs=0.002
    )
    assert (scored.predicted_late == (scored.p_late > 0.5)).all()


def test_coefficients_minimize_objective(spark, sample_dir, usable):
    terms = models.logistic_coefficients(spark, sample_dir).toPandas().set_index("term")
    reference_model = ExactLogistic(usable)
    assert reference_model.objective(terms.coefficient) <= reference_model.objective(
        reference_model.coefficients
    ) * (1 + 1e-6)
    categorical_terms = terms.filter(like="=", axis="index")
    assert (
        categorical_terms.support.to_dict()
        == reference_model.matrix[categorical_terms.index].sum().to_dict()
    )


def test_boosted_trees_beat_shipping_mode_baseline_on_holdout(
    spark, sample_dir, usable
):
    train_df, test_df = split_train_test(usable)
    scored = (
        models.train_boosted_trees(spark, sample_dir)
        .toPandas()
        .set_index("order_item_id")
        .loc[usable.index]
    )
    assert scored.split.equals(usable.split)
    assert scored.p_late.between(0, 1).all()
    assert pairwise_auc(
        test_df.is_late, scored.p_late[test_df.index]
    ) > mode_baseline_auc(train_df, test_df)


def test_boosting_stops_patience_rounds_after_best_round(spark, sample_dir):
    curve = (
        models.boosting_round_curve(spark, sample_dir)
        .toPandas()
        .set_index("round")
        .sort_index()
    )
    best_round = curve.validation_loss.idxmin()
    assert curve.index[curve.is_best].tolist() == [best_round]
    assert curve.index.tolist() == list(
        range(1, best_round + classifiers.DEFAULT_BOOSTING.patience + 1)
    )
    assert curve.train_loss.max() < math.log(2)


def test_plateau_shorter_than_patience_does_not_trigger_early_stopping(
    toy_examples, monkeypatch
):
    losses = [19, 18, 18.5, 17, 17, *range(16, 6, -1), 7, 7.5, 1]
    monkeypatch.setattr(
        classifiers, "_log_losses", lambda model, df: losses[: model.getNumTrees]
    )
    run = classifiers.boost(
        toy_examples, classifiers.Boosting(max_rounds=18, patience=2)
    )
    assert (run.best_round, run.validation_losses) == (15, losses[:17])


def test_fitted_model_matches_best_round_of_loss_curve(toy_examples):
    config = classifiers.Boosting(
        max_rounds=12, learning_rate=0.9, min_leaf_rows=2, patience=3
    )
    model = classifiers.fit_boosted_trees(toy_examples, config).stages[-1]
    rows = model.transform(toy_examples.vectors.where("is_validation")).collect()
    losses = [-math.log(row.probability[int(row.label)]) for row in rows]
    weighted_loss = np.average(losses, weights=[row.weight for row in rows])
    best_row = (
        classifiers.loss_curve(classifiers.boost(toy_examples, config))
        .where("is_best")
        .first()
    )
    assert model.getNumTrees == best_row.round < config.max_rounds
    assert best_row.validation_loss == pytest.approx(weighted_loss)


@pytest.mark.parametrize(
    "kept", [classifiers.IS_VALIDATION, f"NOT {classifiers.IS_VALIDATION}"]
)
def test_boosting_runs_all_rounds_when_train_or_validation_split_is_empty(
    toy_lines, kept
):
    run = classifiers.boost(
        classifiers.prepare_training_set(toy_lines.where(kept)),
        classifiers.Boosting(max_rounds=3),
    )
    curve = to_sorted_tuples(
        classifiers.loss_curve(run), "round", "validation_loss", "is_best"
    )
    assert curve == [(1, None, False), (2, None, False), (3, None, True)]


def test_boosted_trees_are_independent_of_parallelism_and_partitioning(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr(classifiers, "MIN_ROWS_PER_TASK", 3_000)
    replicated_lines = usable_lines(open_warehouse(spark, tiny_dir)).selectExpr(
        "*", "explode(sequence(0, 19)) AS copy"
    )
    lines = replicated_lines.withColumns(
        {
            "order_item_id": F.expr("20 * order_item_id + copy"),
            "sales": F.expr("sales + copy"),
        }
    )
    scores = []
    for parallelism in (2, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        model = classifiers.fit_boosted_trees(
            classifiers.prepare_training_set(lines.repartition(parallelism)),
            classifiers.Boosting(3),
        )
        scores.append(
            dict(
                to_sorted_tuples(
                    classifiers.with_probability(lines, model),
                    "order_item_id",
                    "p_late",
                )
            )
        )
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)


def test_downsampling_to_max_rows_preserves_class_proportions(toy_lines, toy_examples):
    sampled_df = classifiers.boost(
        toy_examples, classifiers.Boosting(max_rounds=1, max_rows=150)
    ).fitted
    row_count, late_rate = sampled_df.selectExpr("count(*)", "avg(label)").first()
    assert row_count == pytest.approx(0.9 * 150, abs=20)
    assert late_rate == pytest.approx(
        toy_lines.selectExpr("avg(is_late)").first()[0], abs=0.07
    )


def test_ablation_matches_exact_solver(spark, sample_dir, usable):
    train_df, test_df = split_train_test(usable)
    results = {
        row.feature_set: row
        for row in models.feature_ablation(spark, sample_dir).collect()
    }
    for name, features in {"all": FEATURES, **experiments.REDUCED_FEATURE_SETS}.items():
        expected_auc = pairwise_auc(
            test_df.is_late, ExactLogistic(train_df, features).probabilities(test_df)
        )
        assert results[name][1:5] == (
            len(features),
            len(train_df),
            len(test_df),
            pytest.approx(expected_auc, abs=0.001),
        )
        assert results[name].auc_loss == results["all"].roc_auc - results[name].roc_auc


def test_backtest_evaluates_each_year_with_model_trained_on_prior_years(
    spark, sample_dir, usable
):
    results = models.yearly_backtest(spark, sample_dir).collect()
    assert (
        sorted(row.test_year for row in results)
        == sorted(usable.order_year.unique())[1:]
    )
    for row in results:
        train_df = usable[usable.order_year < row.test_year]
        test_df = usable[usable.order_year == row.test_year]
        scores = ExactLogistic(train_df).probabilities(test_df)
        assert (row.train_rows, row.test_rows, row.late_rows) == (
            len(train_df),
            len(test_df),
            test_df.is_late.sum(),
        )
        assert row.roc_auc == pytest.approx(
            pairwise_auc(test_df.is_late, scores), abs=0.001
        )
        assert row.tp + row.fp == pytest.approx((scores >= 0.3).sum(), abs=3)
        assert (row.tp + row.fn, row.total_cost) == (
            row.late_rows,
            25 * row.fp + 150 * row.fn,
        )


def test_backtest_skips_year_when_prior_years_lack_a_class(toy_lines):
    assert (
        experiments.backtest(
            toy_lines.selectExpr("*", "2020 + is_late AS order_year")
        ).collect()
        == []
    )


def test_permutation_importance_permutes_one_feature_at_a_time(toy_lines, toy_model):
    baseline_scores = classifiers.with_probability(toy_lines, toy_model).toPandas()
    baseline_auc = pairwise_auc(baseline_scores.is_late, baseline_scores.p_late)
    scores = importance.shuffled_scores(toy_lines, toy_model, 3, 42).drop("is_late")
    donors = toy_lines.selectExpr("order_item_id AS donor_id", "struct(*) AS donor")
    permuted_columns = {
        name: F.expr(f"if(feature = '{name}', donor.{name}, {name})")
        for name in FEATURES
    }
    permuted_lines = (
        scores.join(toy_lines, "order_item_id")
        .join(donors, "donor_id")
        .withColumns(permuted_columns)
        .drop("donor")
    )
    permuted_scores = classifiers.with_probability(
        permuted_lines, toy_model, "from_raw_features"
    ).toPandas()
    assert permuted_scores.p_late.to_numpy() == pytest.approx(
        permuted_scores.from_raw_features.to_numpy(), abs=1e-12
    )
    auc_drops = {name: [] for name in FEATURES}
    for (feature, _), group_df in permuted_scores.groupby(["feature", "repeat"]):
        assert (
            Counter(group_df.donor_id)
            == Counter(group_df.order_item_id)
            == Counter(baseline_scores.order_item_id)
        )
        auc_drops[feature].append(
            baseline_auc - pairwise_auc(group_df.is_late, group_df.p_late)
        )

    ranking = sorted(
        importance.permutation_importance(toy_lines, toy_model, repeats=3).collect()
    )
    constant_features = sorted(set(FEATURES) - {"shipping_mode_name", "sales"})
    assert [row.feature for row in ranking] == [
        "shipping_mode_name",
        "sales",
        *constant_features[:10],
    ]
    for row in ranking:
        assert row[2:] == pytest.approx(
            (np.mean(auc_drops[row.feature]), np.std(auc_drops[row.feature]), 300),
            abs=1e-12,
        )
