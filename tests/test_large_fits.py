"""Tests for the partitioning, checkpointing and encoding overhead of model fitting."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from dockline.operators import classifiers

TWO_FEATURES = ("shipping_mode_name", "sales")


def lines(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id AS order_item_id",
        "string(id % 3) AS shipping_mode_name",
        "id % 7 AS sales",
        "int(id % 2) AS is_late",
    )


def test_large_fit_avoids_many_small_partitions(spark):
    training_set = classifiers.prepare_training_set(lines(spark, 140_000), TWO_FEATURES)
    run = classifiers.boost(
        training_set, classifiers.Boosting(max_rounds=1, max_depth=1)
    )
    assert run.fitted.rdd.getNumPartitions() == 12
    assert (
        run.fitted.count()
        == lines(spark, 140_000).filter(f"NOT {classifiers.IS_VALIDATION}").count()
    )


def test_boosting_does_not_checkpoint_unused_vectors(spark, monkeypatch):
    checkpoints = []
    original_checkpointed = classifiers.checkpointed
    monkeypatch.setattr(
        classifiers,
        "checkpointed",
        lambda df: checkpoints.append(original_checkpointed(df)) or checkpoints[-1],
    )
    training_set = classifiers.prepare_training_set(lines(spark, 2_000), TWO_FEATURES)
    run = classifiers.boost(
        training_set, classifiers.Boosting(max_rounds=1, max_depth=1, max_rows=200)
    )
    assert [df.filter(~F.col("is_validation")).count() for df in checkpoints] == [
        run.fitted.count()
    ]


def test_boosting_encodes_only_sampled_rows(spark, monkeypatch):
    assembler_inputs = []
    original_transform = VectorAssembler.transform
    monkeypatch.setattr(
        VectorAssembler,
        "transform",
        lambda self, df: assembler_inputs.append(df) or original_transform(self, df),
    )
    training_set = classifiers.prepare_training_set(lines(spark, 2_000), TWO_FEATURES)
    run = classifiers.boost(
        training_set, classifiers.Boosting(max_rounds=1, max_depth=1, max_rows=200)
    )
    assert [
        df.filter(f"NOT {classifiers.IS_VALIDATION}").count() for df in assembler_inputs
    ] == [run.fitted.count()]


def test_large_logistic_fit_avoids_repartition_and_vector_assembler(spark, monkeypatch):
    df = lines(spark, 2_000).withColumn(
        "is_late", F.expr("int(pmod(hash(order_item_id), 9) < sales)")
    )
    training_set = classifiers.prepare_training_set(df, TWO_FEATURES)
    with monkeypatch.context() as patch:
        patch.setattr(
            classifiers.TrainingSet, "vectors", training_set.draw(training_set.rows)
        )
        expected = classifiers.fit_logistic(training_set).stages[-1]
    monkeypatch.setattr(classifiers, "MIN_ROWS_PER_TASK", 100)
    monkeypatch.setattr(VectorAssembler, "transform", None)
    monkeypatch.setattr(type(df), "repartition", None)
    actual = classifiers.fit_logistic(training_set).stages[-1]
    assert actual.coefficients.toArray() == pytest.approx(
        expected.coefficients.toArray(), abs=1e-8
    )
    assert actual.intercept == pytest.approx(expected.intercept, abs=1e-8)


def test_vectors_from_single_large_file_are_repartitioned(spark, monkeypatch):
    monkeypatch.setattr(classifiers, "MIN_ROWS_PER_TASK", 10)
    monkeypatch.setattr(classifiers, "MAX_ROWS_PER_TASK", 100)
    vectors_df = classifiers.prepare_training_set(
        lines(spark, 2_000).coalesce(1), TWO_FEATURES
    ).vectors
    assert (vectors_df.rdd.getNumPartitions(), vectors_df.count()) == (20, 2_000)


def test_stored_vectors_match_pipeline_and_reject_null_numeric_features(spark):
    # Synthetic edge-case categories: an empty string, one containing the separator, and invalid UTF-8.
    category_expr = "elt(int(order_item_id % 6) + 1, '', 'a=b', string(x'ff'), 'modé ', 'unseen', NULL)"
    df = lines(spark, 60).withColumns(
        {"payment_type": F.expr(category_expr), "is_international": F.lit(0)}
    )
    features = (*TWO_FEATURES, "payment_type", "is_international")
    encoder = classifiers.prepare_training_set(
        df.filter("order_item_id % 6 < 4"), features
    ).encoder
    actual, expected = (
        sorted(
            (row.order_item_id, *row.features.toArray()) for row in encoded_df.collect()
        )
        for encoded_df in (
            encoder.stored_vectors(df, ["order_item_id"]),
            encoder.pipeline.transform(df),
        )
    )
    assert actual == expected
    with pytest.raises(PySparkException, match="without a number for sales"):
        encoder.stored_vectors(
            df.withColumn("sales", F.expr("nullif(sales, 3)")), ["order_item_id"]
        )
