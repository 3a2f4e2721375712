"""Feature engineering queries: labels, train/test split, scaling, encoding and what-if orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockline.operators import drift, encoding, features, scenarios
from dockline.operators.feed import parse_feed_lines
from dockline.operators.holdout import choose_holdout
from dockline.operators.value_lists import value_lists
from dockline.session import materialize
from dockline.sources.tables import read_table
from dockline.sources.warehouse import open_warehouse


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered line with its fifteen features and late-delivery label."""
    columns = (*features.FEATURES, "destination_market", "delivery_status")
    return features.labelled_lines(open_warehouse(spark, data_dir), columns)


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The late and not-late delivered lines, and the weights that balance them."""
    return features.class_balance(
        features.labelled_lines(open_warehouse(spark, data_dir), [])
    )


def international_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of delivered lines shipped between different markets."""
    return features.international_share(
        features.labelled_lines(open_warehouse(spark, data_dir), ["is_international"])
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign usable lines to a deterministic 80/20 train/test split, stratified by label."""
    nullable_features = [
        name for name in features.NUMERIC_FEATURES if name != "is_international"
    ]
    usable = features.usable_lines(open_warehouse(spark, data_dir), nullable_features)
    labels = materialize(usable.select("order_item_id", "is_late"))
    return choose_holdout(labels).assign(labels)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the ten numeric features of the usable lines."""
    usable = features.usable_lines(
        open_warehouse(spark, data_dir), features.NUMERIC_FEATURES
    ).drop("is_late")
    return encoding.scale_features(usable, encoding.fit_scales(usable))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the what-if orders' categorical features using levels fitted on the delivered lines."""
    labelled = features.labelled_lines(
        open_warehouse(spark, data_dir), features.CATEGORICAL_FEATURES
    )
    inputs = read_table(spark, data_dir, "order_scenarios").select(
        "scenario_id", *features.CATEGORICAL_FEATURES
    )
    return encoding.indicator_slots(
        inputs.distinct(), "scenario_id", encoding.fit_levels(labelled)
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable line's feature vector, expanded into its individual slots."""
    return encoding.vector_slots(
        materialize(features.usable_lines(open_warehouse(spark, data_dir)))
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the delivered lines and the feed's new lines."""
    star = open_warehouse(spark, data_dir)
    new_features = features.new_order_features(
        parse_feed_lines(read_table(spark, data_dir, "order_feed")), star["fact_orders"]
    )
    return drift.feature_drift(features.labelled_lines(star), new_features)


def scenario_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in defaults for the what-if orders and validate them against bounds and value lists."""
    allowed_values = scenarios.Choices.of(value_lists(open_warehouse(spark, data_dir)))
    return scenarios.prepare_scenarios(
        read_table(spark, data_dir, "order_scenarios").distinct(), allowed_values
    ).drop("submitted_at")
