"""Tests for views, snapshots, flat exports and database copies."""

from __future__ import annotations

import json

import pytest
from dockline.operators import kpis, value_lists
from dockline.sources.warehouse import open_warehouse
from tests.builders import build_dataframe, to_sorted_tuples, write_tables


def test_problem_routes_require_fifty_lines_and_break_ties_by_name(spark):
    geographies = [
        {"geography_key": key, "market": "North", "country": f"Land {key:02d}"}
        for key in range(22)
    ]
    late_line = {
        "order_geography_key": 0,
        "days_for_shipping_real": 3,
        "days_for_shipping_scheduled": 1,
    }
    order_lines = [
        late_line | {"customer_geography_key": key}
        for key in range(22)
        for _ in range(50)
    ][1:]
    tables = {
        "fact_orders": build_dataframe(spark, "fact_orders", order_lines),
        "dim_geography": build_dataframe(spark, "dim_geography", geographies),
    }
    routes = to_sorted_tuples(
        kpis.PROBLEM_ROUTES.report(tables), "position", "destination_country"
    )
    assert routes == [(key, f"Land {key:02d}") for key in range(1, 21)]


def test_value_lists_follow_dictionary_order(spark, tmp_path):
    expected_order = [
        "",
        "A b",
        "A-b",
        "A1",
        "Ab",
        "Cable ",
        "CB ",
        "Easel",
        "Easel ",
        "easel",
        "Éasel",
        "eReader",
        "Felt",
    ]
    products = [
        {"product_key": key, "category_name": name}
        for key, name in enumerate([None, *sorted(expected_order)])
    ]
    value_lists_df = value_lists.value_lists(
        open_warehouse(spark, write_tables(tmp_path, dim_product=products))
    )
    assert to_sorted_tuples(value_lists_df, "position", "value") == list(
        enumerate(expected_order, 1)
    )
