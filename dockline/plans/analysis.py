"""Analyse the saved classifier on its test set, without refitting."""

from __future__ import annotations

from pyspark.sql import SparkSession

from dockline.functions.risk import DEFAULT_COSTS, ErrorCosts
from dockline.operators import cutoffs
from dockline.operators.classifiers import with_probability
from dockline.operators.importance import permutation_importance
from dockline.plans.training import load_model
from dockline.session import checkpointed, run_concurrently
from dockline.sources.releases import Release, current_release
from dockline.sources.warehouse import open_warehouse

THRESHOLD_SWEEP = "threshold_sweep"
THRESHOLD_SUMMARY = "threshold_summary"
CHEAPEST_THRESHOLD = "cheapest_threshold"
FEATURE_IMPORTANCE = "feature_importance"


def analyse_model(
    spark: SparkSession,
    warehouse_dir: str,
    model_dir: str,
    analysis_dir: str,
    costs: ErrorCosts = DEFAULT_COSTS,
) -> Release:
    """Publish the cost of each cutoff, the minimum-cost cutoff and permutation feature importance."""
    model = load_model(spark, model_dir)
    test_df = model.test_rows(open_warehouse(spark, warehouse_dir))
    sweep_df = checkpointed(
        cutoffs.sweep_cutoffs(
            with_probability(test_df, model.pipeline), [], costs=costs
        )
    )
    tables = {
        FEATURE_IMPORTANCE: permutation_importance(test_df, model.pipeline),
        THRESHOLD_SWEEP: cutoffs.with_savings(sweep_df),
        THRESHOLD_SUMMARY: cutoffs.summarize_sweep(sweep_df),
        CHEAPEST_THRESHOLD: cutoffs.select_min_cost_cutoff(sweep_df, []),
    }
    draft = current_release(spark, analysis_dir).draft(keep=False)
    run_concurrently(spark, lambda name: draft.write(name, tables[name]), tables)
    return draft.publish(made_from=model.release.name)
