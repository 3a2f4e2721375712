"""Batch scoring with the saved classifier."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from dockline.functions.risk import RECOMMENDED_CUTOFF
from dockline.operators import predictions
from dockline.operators.features import new_order_features
from dockline.operators.feed import parse_feed_lines
from dockline.operators.scenarios import Choices
from dockline.plans.reporting import DashboardSource
from dockline.plans.training import load_model
from dockline.sources.releases import Release, current_release
from dockline.sources.warehouse import open_warehouse

PREDICTIONS = "predictions"


def score_scenarios(
    scenarios: DataFrame, source: DashboardSource, model_dir: str, output_dir: str
) -> Release:
    """Publish one prediction per what-if order, validated against the value lists of ``source``."""
    model = load_model(source.spark, model_dir).pipeline
    allowed_values = Choices.of(source.value_lists())
    return _publish(
        predictions.predict_scenarios(scenarios.distinct(), allowed_values, model),
        output_dir,
    )


def score_feed(
    feed: DataFrame,
    warehouse_dir: str,
    model_dir: str,
    output_dir: str,
    cutoff: Decimal = RECOMMENDED_CUTOFF,
) -> Release:
    """Publish a prediction for every feed line not yet in the warehouse, flagging those to expedite."""
    model = load_model(feed.sparkSession, model_dir).pipeline
    features = new_order_features(
        parse_feed_lines(feed),
        open_warehouse(feed.sparkSession, warehouse_dir)["fact_orders"],
    )
    return _publish(predictions.predict_lines(features, model, cutoff), output_dir)


def _publish(predictions_df: DataFrame, output_dir: str) -> Release:
    draft = current_release(predictions_df.sparkSession, output_dir).draft(keep=False)
    draft.write(PREDICTIONS, predictions_df)
    return draft.publish()
