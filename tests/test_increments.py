"""Tests that incremental jobs preserve existing data, are idempotent and can be safely interrupted."""

from __future__ import annotations

import pytest

from dockline import schemas
from dockline.operators.kpis import DEMAND
from dockline.plans import increments
from dockline.plans.load import require_valid_keys
from dockline.sources.releases import Draft
from dockline.sources.tables import read_table
from dockline.sources.warehouse import clone_warehouse, open_warehouse
from tests.builders import build_order_feed, to_sorted_tuples, write_tables


@pytest.fixture
def warehouse_dir(spark, tiny_dir, tmp_path):
    return clone_warehouse(spark, tiny_dir, str(tmp_path / "warehouse")).release.folder


@pytest.fixture
def order_feed(spark, tiny_dir):
    return read_table(spark, tiny_dir, "order_feed")


def collect_star_tables(warehouse):
    return {table: to_sorted_tuples(df) for table, df in warehouse.items()}


def stop_before_publishing(draft, **notes):
    raise InterruptedError


def test_append_is_atomic_and_idempotent(spark, order_feed, warehouse_dir, monkeypatch):
    original_warehouse = open_warehouse(spark, warehouse_dir)
    before = collect_star_tables(original_warehouse)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Draft, "publish", stop_before_publishing)
        increments.append_feed(order_feed, warehouse_dir)
    assert collect_star_tables(open_warehouse(spark, warehouse_dir)) == before

    updated_warehouse = increments.append_feed(order_feed, warehouse_dir)
    after = collect_star_tables(updated_warehouse)
    assert all(set(before[table]) < set(after[table]) for table in before)
    require_valid_keys(
        {
            **updated_warehouse,
            "fact_orders": updated_warehouse["fact_orders"].subtract(
                original_warehouse["fact_orders"]
            ),
        }
    )
    assert (
        collect_star_tables(increments.append_feed(order_feed, warehouse_dir)) == after
    )


def test_upsert_customers_is_idempotent(order_feed, warehouse_dir):
    first_run = increments.upsert_customers(order_feed, warehouse_dir)
    second_run = increments.upsert_customers(order_feed, warehouse_dir)
    assert not first_run.release.read(increments.CUSTOMER_CHANGES).isEmpty()
    assert second_run.release.read(increments.CUSTOMER_CHANGES).isEmpty()
    assert to_sorted_tuples(second_run["dim_customer"]) == to_sorted_tuples(
        first_run["dim_customer"]
    )


def test_merge_corrections_updates_attributes_but_not_keys(spark, tmp_path):
    warehouse_dir = write_tables(
        tmp_path,
        dim_customer=[{"customer_key": 40, "customer_id": 4}],
        fact_orders=[
            {
                "order_item_id": 1,
                "order_id": 10,
                "customer_key": 40,
                "sales": 5,
                "payment_type": "CARD",
            }
        ],
    )
    corrections = build_order_feed(
        spark,
        {"order_item_id": 1, "order_id": 11, "customer_id": 5, "sales": 6},
        {"order_item_id": 2, "order_id": 12, "customer_id": 4, "sales": 7},
        {"order_item_id": 2, "order_id": 12, "customer_id": 5, "sales": 8},
        {"order_item_id": 2, "sales": 9},
    )
    first_run = increments.merge_corrections(corrections, warehouse_dir)
    lines = to_sorted_tuples(
        first_run["fact_orders"],
        *schemas.LINE_IDS,
        "customer_key",
        "sales",
        "payment_type",
    )
    assert lines == [(1, 10, 40, 6, None), (2, 12, 41, 8, None)]
    require_valid_keys(first_run)

    second_run = increments.merge_corrections(corrections, warehouse_dir)
    assert second_run.release.read(increments.LINE_CHANGES).isEmpty()
    assert collect_star_tables(second_run) == collect_star_tables(first_run)


def test_demand_update_rewrites_only_affected_partition_and_deduplicates_lines(
    spark, warehouse_dir, tmp_path
):
    demand_dir = str(tmp_path / "demand")
    initial_snapshot = increments.init_demand_snapshot(
        spark, warehouse_dir, demand_dir
    ).read(DEMAND.name)
    year, month = initial_snapshot.select("year", "month_number").first()
    line = {
        "order_item_id": -1,
        "order_id": 1,
        "product_card_id": -1,
        "order_date": f"{month}/2/{year} 9:00",
    }
    feed_df = build_order_feed(spark, line | {"sales": 3}, line | {"sales": 100})
    warehouse = increments.append_feed(feed_df, warehouse_dir)

    first_run = increments.update_demand_snapshot(
        feed_df, warehouse_dir, demand_dir
    ).read(DEMAND.name)
    (rewritten_file,) = set(initial_snapshot.inputFiles()) - set(first_run.inputFiles())
    assert f"={year}-{month}/" in rewritten_file
    assert to_sorted_tuples(first_run.drop("added_lines")) == to_sorted_tuples(
        DEMAND.query(warehouse)
    )

    second_run = increments.update_demand_snapshot(
        feed_df, warehouse_dir, demand_dir
    ).read(DEMAND.name)
    assert set(second_run.inputFiles()) == set(first_run.inputFiles())
    assert second_run.groupBy().sum("added_lines").first()[0] == 1


def test_customer_history_is_consistent_for_overlapping_and_out_of_order_feeds(
    order_feed, tiny_dir, tmp_path
):
    def record_history(feed_df, subdir):
        release = increments.record_customer_history(
            feed_df, tiny_dir, str(tmp_path / subdir)
        )
        return to_sorted_tuples(release.read(increments.CUSTOMER_HISTORY))

    single_batch_history = record_history(order_feed, "at_once")
    assert record_history(order_feed, "at_once") == single_batch_history
    assert (
        record_history(order_feed.filter("feed_pos % 3 > 0"), "in_parts")
        != single_batch_history
    )
    assert (
        record_history(order_feed.filter("feed_pos % 3 < 2"), "in_parts")
        == single_batch_history
    )
