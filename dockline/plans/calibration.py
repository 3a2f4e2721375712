"""Calibrate each model's logged scores into probabilities that match the observed late rate.

Risk bands and cost cutoffs treat scores as probabilities, which is only valid after calibration. The curve is
an isotonic regression: the least-squares non-decreasing fit, which preserves the model's ranking.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.errors import MissingInputError
from dockline.functions.expressions import named_columns
from dockline.functions.risk import IS_PROBABILITY
from dockline.operators import score_log
from dockline.operators.joins import union_all
from dockline.session import run_concurrently, materialize
from dockline.sources.releases import Release, current_release
from dockline.sources.warehouse import open_warehouse

CALIBRATED_SCORES = "calibrated_scores"

Curves = Mapping[str, IsotonicRegressionModel]
"""Calibration curves keyed by model name."""

# Adding zero normalizes -0.0 to 0.0; MLlib would otherwise treat them as distinct scores.
_SCORE = "p_late + 0D"


def calibrate_log(
    log_df: DataFrame, warehouse_dir: str, calibration_dir: str
) -> Release:
    """Fit each model's curve on its delivered lines, calibrate all current scores, and publish curves and scores."""
    spark = log_df.sparkSession
    outcomes = score_log.get_delivery_outcomes(
        open_warehouse(spark, warehouse_dir)["fact_orders"]
    )
    joined = score_log.current_scores(log_df).join(outcomes, "order_item_id", "left")
    scores = materialize(
        joined.select("model_name", "order_item_id", "p_late", "is_late")
    )
    curves = fit_curves(scores)

    draft = current_release(spark, calibration_dir).draft(keep=False)
    entry_by_model = {name: f"curve_{index}" for index, name in enumerate(curves)}
    run_concurrently(
        spark,
        lambda name: curves[name].save(draft.reserve(entry_by_model[name])),
        curves,
    )
    draft.write(CALIBRATED_SCORES, with_calibrated_scores(scores, curves))
    return draft.publish(curves=entry_by_model)


def load_curves(spark: SparkSession, calibration_dir: str) -> Curves:
    """Load the latest curves published in ``calibration_dir``, for calibrating new scores."""
    release = current_release(spark, calibration_dir)
    if "curves" not in release.notes:
        raise MissingInputError(
            f"No calibration was found in {calibration_dir}. Fit one first."
        )
    entry_by_model = release.notes["curves"]
    return {
        name: IsotonicRegressionModel.load(*release.paths(entry))
        for name, entry in entry_by_model.items()
    }


def fit_curves(scores: DataFrame) -> Curves:
    """Fit a curve for each model that has scores with a non-null ``is_late``. Equal scores are aggregated first."""
    weighted_scores = materialize(
        scores.filter("is_late IS NOT NULL")
        .groupBy("model_name", *named_columns(score=_SCORE))
        .agg(*named_columns(label="avg(is_late)", weight="double(count(*))"))
    )
    model_names = sorted(
        name for (name,) in weighted_scores.select("model_name").distinct().collect()
    )

    def fit_curve(model_name: str) -> IsotonicRegressionModel:
        regression = IsotonicRegression(
            featuresCol="score", weightCol="weight", predictionCol="p_calibrated"
        )
        return regression.fit(weighted_scores.filter(F.col("model_name") == model_name))

    return run_concurrently(scores.sparkSession, fit_curve, model_names)


def with_calibrated_scores(scores: DataFrame, curves: Curves) -> DataFrame:
    """Add ``p_calibrated`` by clamped linear interpolation, or null if the row has no curve or valid probability."""
    curve_key = F.when(
        F.expr(IS_PROBABILITY) & F.col("model_name").isin(list(curves)),
        F.col("model_name"),
    )
    df = scores.withColumn("score", F.expr(_SCORE))
    calibrated_dfs = [
        curve.transform(df.filter(curve_key == name)) for name, curve in curves.items()
    ]
    uncalibrated_df = df.filter(curve_key.isNull()).withColumn(
        "p_calibrated", F.lit(None).cast("double")
    )
    return union_all([*calibrated_dfs, uncalibrated_df]).drop("score")
