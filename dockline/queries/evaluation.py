"""Queries that evaluate logged predictions against delivery outcomes, tune cutoffs and prioritize order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockline.functions.risk import DEFAULT_COSTS, ErrorCosts
from dockline.operators import cutoffs, evaluation, roc, score_log
from dockline.operators.star import with_attributes
from dockline.plans import calibration, model_report
from dockline.session import create_scratch_folder
from dockline.sources.tables import read_table
from dockline.sources.warehouse import open_warehouse

_MODEL_KEY = ["model_name"]


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return roc.roc_auc(_load_scores_with_outcomes(spark, data_dir), _MODEL_KEY)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC per origin market, to within 0.005."""
    return roc.approx_roc_auc(
        _load_scores_with_outcomes(spark, data_dir, "market"), [*_MODEL_KEY, "market"]
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's current scores to probabilities that match the observed late rate."""
    logged_scores = read_table(spark, data_dir, "score_log")
    return calibration.calibrate_log(
        logged_scores, data_dir, create_scratch_folder(spark)
    ).read(calibration.CALIBRATED_SCORES)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and F1 at the default cutoff."""
    return evaluation.confusion_matrix(
        _load_scores_with_outcomes(spark, data_dir), _MODEL_KEY
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall, F1 and support, per class and overall."""
    return evaluation.classification_report(
        confusion_matrix(spark, data_dir), _MODEL_KEY
    )


def champion_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model comparison report and return each model's AUC, F1 and champion flag."""
    logged_scores = read_table(spark, data_dir, "score_log")
    return model_report.compare_logged_models(
        logged_scores, data_dir, create_scratch_folder(spark)
    ).read(model_report.COMPARISON)


def monthly_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's ranking quality and calibration by month."""
    return evaluation.calibration_summary(
        _load_scores_with_outcomes(spark, data_dir), [*_MODEL_KEY, "period"]
    )


def threshold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and alert volume at nine cutoffs."""
    return cutoffs.alert_table(_load_scores_with_outcomes(spark, data_dir), _MODEL_KEY)


def threshold_cost_sweep(
    spark: SparkSession, data_dir: str, costs: ErrorCosts = DEFAULT_COSTS
) -> DataFrame:
    """Compute each model's misclassification cost at 31 cutoffs."""
    return cutoffs.sweep_cutoffs(
        _load_scores_with_outcomes(spark, data_dir), _MODEL_KEY, costs=costs
    )


def threshold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model's metrics and cost at the five headline cutoffs."""
    return cutoffs.summarize_sweep(threshold_cost_sweep(spark, data_dir))


def cost_optimal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's minimum-cost cutoff and its saving relative to a cutoff of 0.50."""
    return cutoffs.select_min_cost_cutoff(
        threshold_cost_sweep(spark, data_dir), _MODEL_KEY
    ).select(
        *_MODEL_KEY,
        "threshold",
        "total_cost",
        *cutoffs.METRIC_COLUMNS,
        "default_cost",
        "saving",
        "saving_pct",
    )


def mode_cost_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's minimum-cost cutoff per shipping mode with the baseline of expediting every line."""
    group_columns = [*_MODEL_KEY, "shipping_mode_name"]
    cost_sweep = cutoffs.sweep_cutoffs(
        _load_scores_with_outcomes(spark, data_dir, "shipping_mode_name"), group_columns
    )
    return cutoffs.compare_to_flag_all_baseline(
        cutoffs.select_min_cost_cutoff(cost_sweep, group_columns), group_columns
    )


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every logged probability to a predicted outcome and a risk band."""
    return score_log.risk_bands(read_table(spark, data_dir, "score_log"))


def expedite_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk order lines per week and model, for proactive intervention."""
    return score_log.worklist(
        read_table(spark, data_dir, "score_log"), open_warehouse(spark, data_dir)
    )


def _load_scores_with_outcomes(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    star = open_warehouse(spark, data_dir)
    outcomes = with_attributes(
        score_log.get_delivery_outcomes(star["fact_orders"]), star, *attributes
    )
    return score_log.with_outcomes(
        score_log.current_scores(read_table(spark, data_dir, "score_log")), outcomes
    )
