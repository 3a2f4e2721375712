"""Training, analysis and scoring queries for the late-delivery classifiers.

Queries that need a saved classifier reuse the one that ``late_model_training`` saved in this
session, or train one first if none exists.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from dockline.functions.delivery import flag
from dockline.functions.expressions import named_columns
from dockline.operators import classifiers, cutoffs, experiments, importance
from dockline.operators.evaluation import PREDICTS_LATE
from dockline.operators.features import FEATURES, usable_lines
from dockline.operators.holdout import choose_holdout
from dockline.plans import analysis, scoring, selection, training
from dockline.plans.database_refresh import refresh_database
from dockline.plans.refresh import refresh_all
from dockline.plans.reporting import DashboardSource, copy_to_database
from dockline.queries.workspace import (
    prepare_landing_folder,
    create_model_copy,
    model_folder,
    get_session_database,
    trained_model_folder,
)
from dockline.session import run_concurrently, materialize, create_scratch_folder
from dockline.sources.tables import read_table
from dockline.sources.warehouse import open_warehouse


def late_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both classifiers, save the better one, and return the test metrics for each."""
    return training.train_models(spark, data_dir, model_folder(spark, data_dir)).read(
        training.METRICS
    )


def late_model_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved classifier's misclassification cost on its test set at 31 cutoffs."""
    release = analysis.analyse_model(
        spark,
        data_dir,
        trained_model_folder(spark, data_dir),
        create_scratch_folder(spark),
    )
    return release.read(analysis.THRESHOLD_SWEEP).selectExpr(
        "threshold",
        "tp + fp + fn + tn AS test_rows",
        *cutoffs.CONFUSION_COLUMNS,
        *cutoffs.METRIC_COLUMNS,
        "total_cost",
        "saving",
        "is_cheapest",
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved classifier's top twelve features by permutation importance (drop in test AUC)."""
    model = training.load_model(spark, trained_model_folder(spark, data_dir))
    return importance.permutation_importance(
        model.test_rows(open_warehouse(spark, data_dir)), model.pipeline
    )


def scenario_risk_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid what-if order with the saved classifier."""
    release = scoring.score_scenarios(
        read_table(spark, data_dir, "order_scenarios"),
        DashboardSource(spark, data_dir),
        trained_model_folder(spark, data_dir),
        create_scratch_folder(spark),
    )
    return release.read(scoring.PREDICTIONS).drop("submitted_at")


def score_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed's new order lines with the saved classifier and flag those to expedite."""
    feed = read_table(spark, data_dir, "order_feed")
    release = scoring.score_feed(
        feed,
        data_dir,
        trained_model_folder(spark, data_dir),
        create_scratch_folder(spark),
    )
    return release.read(scoring.PREDICTIONS)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on the training split and score every usable line."""
    return _fit_and_score(_load_usable_lines(spark, data_dir), classifiers.fit_logistic)


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on the training split and score every usable line."""
    return _fit_and_score(
        _load_usable_lines(spark, data_dir), classifiers.fit_boosted_trees
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on all usable lines and return the coefficient of each feature and level."""
    training_set = classifiers.prepare_training_set(_load_usable_lines(spark, data_dir))
    return classifiers.coefficient_table(
        training_set, classifiers.fit_logistic(training_set)
    )


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss per boosting round, stopping after ten consecutive rounds without validation improvement."""
    usable = _load_usable_lines(spark, data_dir)
    training_set = classifiers.prepare_training_set(
        choose_holdout(usable).train(usable)
    )
    return classifiers.loss_curve(classifiers.boost(training_set))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the AUC drop without the engineered features, and with only shipping mode and promised days."""
    return experiments.ablation(_load_usable_lines(spark, data_dir))


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest on each year using a model trained on the preceding years."""
    return experiments.backtest(_load_usable_lines(spark, data_dir, "order_year"))


def cross_validated_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 3-fold cross-validation on the logistic model and trees of two depths, then refit and save the best."""
    return selection.select_model(spark, data_dir, create_scratch_folder(spark)).read(
        selection.CROSS_VALIDATION
    )


def model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a challenger with the feed's outcomes and evaluate it against a copy of the saved classifier."""
    feed = read_table(spark, data_dir, "order_feed")
    # Boosting runs many short sequential jobs that leave cores idle, so train both models concurrently.
    training_jobs = [
        partial(trained_model_folder, spark, data_dir),
        partial(selection.prepare_challenge, feed, data_dir),
    ]
    incumbent_dir, challenger_run = run_concurrently(
        spark, lambda train: train(), training_jobs
    ).values()
    release = selection.promote_if_better(
        feed, data_dir, create_model_copy(spark, incumbent_dir), prepared=challenger_run
    )
    return release.read(selection.PROMOTION)


def database_warehouse_refresh(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Append the feed to a database copy of the warehouse, train from that database, and return a run summary."""
    database = get_session_database(spark, url, "refreshed")
    copy_to_database(data_dir, database)
    return refresh_database(
        database,
        read_table(spark, data_dir, "order_feed"),
        create_scratch_folder(spark),
    )


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw extracts to model and snapshot, and return a one-row summary."""
    return refresh_all(
        spark, prepare_landing_folder(spark, data_dir), create_scratch_folder(spark)
    ).summary()


def _load_usable_lines(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return materialize(
        usable_lines(open_warehouse(spark, data_dir), (*FEATURES, *extra_columns))
    )


def _fit_and_score(
    usable: DataFrame, fit: Callable[[classifiers.TrainingSet], PipelineModel]
) -> DataFrame:
    holdout = choose_holdout(usable)
    model = fit(classifiers.prepare_training_set(holdout.train(usable)))
    return classifiers.with_probability(holdout.assign(usable), model).select(
        "order_item_id",
        "is_late",
        "split",
        "p_late",
        *named_columns(predicted_late=flag(PREDICTS_LATE)),
    )
