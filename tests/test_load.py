"""Tests for the full load and its KPIs, using seven order lines with hand-calculated expected values."""

from __future__ import annotations

import shutil
from datetime import date
from decimal import Decimal

import pytest

from dockline import schemas
from dockline.errors import ConstraintError, MissingInputError
from dockline.operators import facts, kpis
from dockline.plans.load import QUARANTINE, count_loaded_rows, load_warehouse
from dockline.sources.warehouse import open_warehouse
from tests.builders import build_csv_extract, to_sorted_tuples

COLUMNS = (
    "order_item_id",
    "order_id",
    "customer_id",
    "customer_segment",
    "shipping_mode_name",
    "days_for_shipping_scheduled",
    "days_for_shipping_real",
    "delivery_status",
    "sales",
    "order_profit_per_order",
)
ORDER_LINES = [
    dict(zip(COLUMNS, values))
    for values in [
        (1, 10, 9, "Household", "Ground", 4, 3, "Advance shipping", 100, 20),
        (2, 10, 9, "Trade", "Ground", 4, 4, "Shipping on time", 50, -5),
        (3, 11, 2, "Trade", "Air", 1, 2, "Late delivery", 200, 30),
        (4, 12, 3, "Samples", "Courier", 0, 0, "Shipping canceled", 0, 0),
        (5, 13, 2, "Trade", None, 2, 6, "Late delivery", 150, 15),
        (6, 14, 9, "Household", "Road", 2, None, None, 100, 10),
        (3, 11, 2, "Trade", "Rail", 1, 5, "Late delivery", 999, 1),
    ]
]
ORDER_LINES[0] |= {
    "order_date": "1/1/2017 8:00",
    "customer_city": "Lyre",
    "latitude": "1.5",
}
ORDER_LINES[1] |= {"order_city": "Lyre", "order_region": "Coast", "latitude": "2.5"}
ORDER_LINES[2] |= {
    "order_city": "Lyre",
    "order_state": "East",
    "latitude": "3.5",
    "longitude": "4.5",
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Return a directory containing ``extracts`` and the ``warehouse`` loaded from them."""
    base_dir = tmp_path_factory.mktemp("load")
    (base_dir / "extracts").mkdir()
    (base_dir / "extracts" / "monday.csv").write_bytes(
        build_csv_extract(ORDER_LINES[:4]) + b"cut short\n"
    )
    (base_dir / "extracts" / "tuesday.csv").write_bytes(
        build_csv_extract(ORDER_LINES[4:], schemas.STORED_COLUMNS[::-1])
    )
    load_warehouse(spark, str(base_dir / "extracts"), str(base_dir / "warehouse"))
    return base_dir


@pytest.fixture(scope="module")
def star(spark, loaded):
    return open_warehouse(spark, str(loaded / "warehouse"))


@pytest.fixture
def own_copy(loaded, tmp_path):
    return str(shutil.copytree(loaded / "warehouse", tmp_path / "warehouse"))


def to_decimals(*values):
    return [value and Decimal(value) for value in values]


def test_tables_are_written_with_declared_schemas(spark, star):
    for table, columns in schemas.WAREHOUSE_TABLES.items():
        assert spark.read.parquet(*star.release.paths(table)).dtypes == list(
            columns.items()
        )
    assert to_sorted_tuples(
        star.release.read(QUARANTINE), "file_name", "record_no", "reason"
    ) == [("monday.csv", 5, "malformed")]


def test_deduplication_keeps_first_record_and_dimensions_include_values_from_duplicates(
    star,
):
    assert to_sorted_tuples(
        star["fact_orders"].filter("order_item_id = 3"), "sales"
    ) == [(200,)]
    customers = to_sorted_tuples(
        star["dim_customer"], "customer_key", "customer_id", "customer_segment"
    )
    assert customers == [(1, 9, "Household"), (2, 2, "Trade"), (3, 3, "Samples")]
    assert [name for _, name in to_sorted_tuples(star["dim_shipping_mode"])] == [
        "Ground",
        "Air",
        "Courier",
        "Road",
        "Rail",
    ]


def test_geography_uses_order_region_and_first_complete_coordinates(star):
    assert to_sorted_tuples(
        star["dim_geography"], "geography_key", "city", "state", "region", "latitude"
    ) == [
        (1, None, None, None, None),
        (2, "Lyre", None, "Coast", Decimal("3.5")),
        (3, "Lyre", "East", None, Decimal("3.5")),
    ]


def test_date_dimension_uses_iso_weeks_and_calendar_years(star):
    assert to_sorted_tuples(star["dim_date"]) == [
        (20170101, date(2017, 1, 1), 1, 7, "Sunday", 52, 1, "January", 1, 2017, 1)
    ]


def test_network_summary_kpis(star):
    expected_kpis = to_decimals(
        "33.33", "33.33", "16.67", "0.80", "1.72", "600.00", "70.00", "11.67"
    )
    assert list(kpis.network_summary(star).first()) == [6, 5, *expected_kpis]


def test_mode_scorecard_can_count_cancelled_lines_as_on_time_and_excludes_null_modes(
    star,
):
    scorecard = to_sorted_tuples(
        kpis.mode_scorecard(star), "shipping_mode_name", "volume", "on_time_pct"
    )
    assert scorecard == [
        ("Air", 1, 0),
        ("Courier", 1, 100),
        ("Ground", 2, 100),
        ("Road", 1, 0),
    ]


def test_margin_is_null_without_sales(star):
    margins = to_sorted_tuples(
        kpis.segment_profitability(star), "customer_segment", "margin_pct"
    )
    assert margins == list(
        zip(["Household", "Samples", "Trade"], to_decimals("10.00", None, "12.86"))
    )


def test_full_load_is_idempotent(spark, loaded, star, own_copy):
    reloaded = load_warehouse(spark, str(loaded / "extracts"), own_copy)
    for table in star:
        assert to_sorted_tuples(reloaded[table]) == to_sorted_tuples(star[table])


def test_loading_single_file_overwrites_warehouse(spark, loaded, own_copy):
    counts = dict(
        count_loaded_rows(
            load_warehouse(spark, str(loaded / "extracts" / "tuesday.csv"), own_copy)
        ).collect()
    )
    assert (counts["fact_orders"], counts["dim_date"], counts[QUARANTINE]) == (3, 0, 0)


@pytest.mark.parametrize("folder", ["absent", "empty"])
def test_missing_input_raises_and_leaves_warehouse_unchanged(
    spark, own_copy, tmp_path, folder
):
    (tmp_path / "empty").mkdir()
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(MissingInputError):
        load_warehouse(spark, str(tmp_path / folder), own_copy)
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_primary_key_violation_prevents_publishing(
    spark, loaded, own_copy, monkeypatch
):
    monkeypatch.setattr(facts, "build_fact", facts.fact_versions)
    with pytest.raises(
        ConstraintError, match=r"primary_key fact_orders\(order_item_id\): 1 rows"
    ):
        load_warehouse(spark, str(loaded / "extracts"), own_copy)
    assert open_warehouse(spark, own_copy)["fact_orders"].count() == 6
