"""Tests for model promotion when the incumbent classifier has not been trained yet."""

from __future__ import annotations

from threading import Barrier

from dockline.operators import classifiers
from dockline.operators.features import NUMERIC_FEATURES
from dockline.plans.increments import append_feed
from dockline.queries.models import model_promotion
from dockline.queries.workspace import create_warehouse_copy
from dockline.schemas import WAREHOUSE_TABLES
from tests.builders import build_order_feed, to_sorted_tuples, write_tables


def generate_order_lines(item_ids):
    base_line = dict.fromkeys(NUMERIC_FEATURES, 1) | {
        "order_id": 1,
        "order_date": "3/4/2024 5:00",
    }
    outcomes = [
        {"delivery_status": "Shipping on time"},
        {"delivery_status": "Late delivery", "sales": 9},
    ]
    return [
        base_line
        | outcomes[item_id % 2]
        | {"feed_pos": item_id, "order_item_id": item_id}
        for item_id in item_ids
    ]


def test_incumbent_and_challenger_are_trained_concurrently(
    spark, tmp_path, monkeypatch
):
    warehouse = append_feed(
        build_order_feed(spark, *generate_order_lines(range(50))),
        create_warehouse_copy(spark, write_tables(tmp_path / "empty")),
    )
    tables = {name: warehouse[name].toArrow().to_pylist() for name in WAREHOUSE_TABLES}
    data_dir = write_tables(
        tmp_path / "data", **tables, order_feed=generate_order_lines(range(50, 100))
    )
    barrier = Barrier(2, timeout=300)
    original_fit = classifiers.fit_boosted_trees

    def fit_after_barrier(examples, boosting):
        barrier.wait()
        return original_fit(examples, classifiers.Boosting(max_rounds=1, max_depth=1))

    monkeypatch.setattr(classifiers, "fit_boosted_trees", fit_after_barrier)
    decision = to_sorted_tuples(
        model_promotion(spark, data_dir),
        "role",
        "train_rows",
        "trial_rows",
        "roc_auc",
        "is_serving",
    )
    assert decision == [
        ("challenger", 72, 10, 1, False),
        ("incumbent", 40, 10, 1, True),
    ]
