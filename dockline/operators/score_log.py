"""Queries over the log of model predictions made at order time."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.functions import risk
from dockline.functions.dates import utc_month, utc_week
from dockline.functions.delivery import IS_DELIVERED, IS_LATE, flag
from dockline.functions.expressions import named_columns
from dockline.operators.ordering import top_per_group
from dockline.operators.star import Star, with_attributes


def current_scores(log_df: DataFrame) -> DataFrame:
    """Return the latest logged probability for each model and order line, ignoring scores outside [0, 1]."""
    return (
        log_df.filter(f"{risk.IS_PROBABILITY} AND order_item_id IS NOT NULL")
        .groupBy("order_item_id", "model_name")
        .agg(
            *named_columns(
                score_id="max(score_id)",
                scored_at="max_by(scored_at, score_id)",
                p_late="max_by(p_late, score_id)",
            )
        )
    )


def get_delivery_outcomes(fact_df: DataFrame) -> DataFrame:
    """Return the delivered order lines with an ``is_late`` label."""
    return fact_df.filter(IS_DELIVERED).select(
        "*", *named_columns(is_late=flag(IS_LATE))
    )


def with_outcomes(scores_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Inner join ``current_scores`` output to delivery outcomes and add ``period``, the UTC month of scoring."""
    return scores_df.join(outcomes_df, "order_item_id").select(
        "*", *named_columns(period=utc_month("scored_at"))
    )


def risk_bands(log_df: DataFrame) -> DataFrame:
    """Return each distinct log entry with its predicted outcome and risk band."""
    return (
        log_df.select("score_id", "order_item_id", "model_name", "p_late")
        .distinct()
        .select(
            "*",
            *named_columns(
                outcome=risk.predicted_outcome(), risk_band=risk.risk_band()
            ),
        )
    )


def worklist(
    log_df: DataFrame,
    star: Star,
    top_n: int = 10,
    cutoff: Decimal = risk.RECOMMENDED_CUTOFF,
) -> DataFrame:
    """Return the ``top_n`` riskiest lines that meet ``cutoff`` per model and UTC week, breaking ties by higher sales."""
    group_cols = ("model_name", "week_start")
    candidates_df = (
        current_scores(log_df)
        .filter(risk.meets_cutoff(cutoff))
        .select("*", *named_columns(week_start=utc_week("scored_at")))
        .join(
            with_attributes(
                star["fact_orders"], star, "shipping_mode_name", how="left"
            ),
            "order_item_id",
            "left",
        )
        .select(
            *group_cols,
            "order_item_id",
            "p_late",
            "order_id",
            "sales",
            "shipping_mode_name",
        )
    )
    ranked_df = top_per_group(
        candidates_df,
        group_cols,
        [F.desc("p_late"), F.desc("sales"), "order_item_id"],
        top_n,
    )
    return ranked_df.select(
        *group_cols, "position", *candidates_df.drop(*group_cols).columns
    )
