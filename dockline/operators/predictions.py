"""Score what-if orders and new order lines with a fitted model, retaining rows that can't be scored."""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from dockline.functions import risk
from dockline.functions.expressions import named_columns
from dockline.operators.classifiers import with_probability
from dockline.operators.features import IS_USABLE, NUMERIC_FEATURES, fill_unknown
from dockline.operators.scenarios import Choices, prepare_scenarios


def predict_scenarios(
    scenarios_df: DataFrame, choices: Choices, model: PipelineModel
) -> DataFrame:
    """Validate each scenario and, if it is valid, predict its late probability, outcome and risk band."""
    return _score_where(
        prepare_scenarios(scenarios_df, choices), model, "is_valid"
    ).select(
        "scenario_id",
        "submitted_at",
        "is_valid",
        "p_late",
        *named_columns(outcome=risk.predicted_outcome(), risk_band=risk.risk_band()),
    )


def predict_lines(
    features_df: DataFrame,
    model: PipelineModel,
    cutoff: Decimal = risk.RECOMMENDED_CUTOFF,
) -> DataFrame:
    """Predict the late probability, risk band and expedite flag of each line with no missing numeric features."""
    return _score_where(
        features_df.select("*", *named_columns(is_scored=IS_USABLE)), model, "is_scored"
    ).select(
        "order_item_id",
        "is_scored",
        "p_late",
        *named_columns(risk_band=risk.risk_band(), expedite=risk.meets_cutoff(cutoff)),
    )


def _score_where(df: DataFrame, model: PipelineModel, condition: str) -> DataFrame:
    """Add ``p_late`` for rows that match ``condition``, leaving it null for the rest.

    The model doesn't accept nulls, so they are filled with placeholders to process all rows in one scan.
    """
    scored_df = with_probability(
        fill_unknown(df).fillna(0, list(NUMERIC_FEATURES)),
        model,
        "probability_if_scored",
    )
    return scored_df.select(
        "*", *named_columns(p_late=f"if({condition}, probability_if_scored, NULL)")
    )
