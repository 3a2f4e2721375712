"""Test reports against hand-computed results on small tables. All data is synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal
from math import log

import pytest

from dockline.queries import analyses, evaluation, features, ingestion, kpis, warehouse
from tests.builders import build_csv_extract, write_tables

LATE = "Late delivery"
ON_TIME = "Shipping on time"
EARLY = "Advance shipping"
CANCELLED = "Shipping canceled"
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
APRIL = date(2024, 4, 1)
SUNDAY_NIGHT = datetime(2024, 3, 31, 23, 59, tzinfo=UTC)
MONDAY = datetime(2024, 4, 1, tzinfo=UTC)


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def assert_result_equals(result_df, *expected_rows):
    def normalize(value):
        return round(float(value), 6) if isinstance(value, (Decimal, float)) else value

    actual = Counter(tuple(map(normalize, row)) for row in result_df.collect())
    assert actual == Counter(tuple(map(normalize, row)) for row in expected_rows)


FACT_KEY_ROWS = table(
    "order_item_id order_id order_date_key shipping_date_key customer_key product_key"
    " order_geography_key customer_geography_key shipping_mode_key",
    (1, 1, 130, 202, 1, 1, 1, 2, 1),
    (2, 1, 130, 131, 3, 2, 1, 2, 1),
    (3, 2, 201, 202, 2, 2, 2, 1, 1),
    (4, 3, 201, 201, 2, 3, 2, 3, 1),
    (5, 4, 401, 130, None, 3, 3, 3, 1),
    (6, 5, None, None, 99, 99, 99, 1, None),
)
FACT_OUTCOME_ROWS = table(
    "delivery_status days_for_shipping_real days_for_shipping_scheduled late_delivery_risk"
    " sales order_profit_per_order order_item_quantity payment_type",
    (LATE, 3, 1, 1, 100, 10, 1, "CARD"),
    (ON_TIME, 1, 1, 1, 60, -9, 2, "CARD"),
    (LATE, 2, 1, 0, 40, 1, None, "bank"),
    (EARLY, 0, 2, 0, 760, None, 4, None),
    (CANCELLED, 1, 1, None, None, None, 5, None),
    (None, None, 2, 0, 5, 1, 6, None),
)
TABLES = {
    "fact_orders": [
        keys | outcome for keys, outcome in zip(FACT_KEY_ROWS, FACT_OUTCOME_ROWS)
    ],
    "dim_date": table(
        "date_key full_date year month_number month_name",
        (130, date(2024, 1, 30), 2024, 1, "January"),
        (131, date(2024, 1, 31), 2024, 1, "January"),
        (201, date(2024, 2, 1), 2024, 2, "February"),
        (202, date(2024, 2, 2), 2024, 2, "February"),
        (401, APRIL, 2024, 4, "April"),
    ),
    "dim_shipping_mode": table(
        "shipping_mode_key shipping_mode_name", (1, "Air"), (2, "Sea")
    ),
    "dim_customer": table(
        "customer_key customer_id customer_segment",
        (1, 10, "Retail"),
        (2, 20, None),
        (3, 10, "Retail"),
    ),
    "dim_product": table(
        "product_key product_card_id department_name category_name",
        (1, 11, "Home", "Lamps"),
        (2, 12, "Home", "Rugs"),
        (3, 13, "Home", None),
    ),
    "dim_geography": table(
        "geography_key city market",
        (1, "Aa", "North"),
        (2, "Bb", "South"),
        (3, None, None),
    ),
    "order_feed": table(
        "feed_pos order_item_id order_id customer_id customer_segment product_card_id order_city market"
        " shipping_mode_name order_date delivery_status sales",
        (1, 7, 6, 10, "Retail", 11, "Aa", "North", "Air", "2/29/2024 1:00", None, 10),
        (2, 7, 6, 10, "Retail", 11, "Aa", "North", "Air", "2/29/2024 1:00", None, 10),
        (
            4,
            7,
            6,
            10,
            "Retail ",
            11,
            "aa",
            "North",
            "Air ",
            "2/30/2024 1:00",
            LATE,
            12.5,
        ),
        (5, 8, None, 10, None, None, None, None, "é" * 50, None, LATE, 1),
        (6, 8, 7, 10, "Retail", 99, None, None, "é" * 51, None, None, None),
        (9, None, 7, 30, None, None, None, None, None, None, None, None),
    ),
    "score_log": table(
        "score_id model_name order_item_id scored_at p_late",
        (1, "m", 1, SUNDAY_NIGHT, 0.1),
        (2, "m", 1, SUNDAY_NIGHT, 0.9),
        (3, "m", 1, SUNDAY_NIGHT, 1.5),
        (4, "m", 2, SUNDAY_NIGHT, 0.5),
        (4, "m", 2, SUNDAY_NIGHT, 0.5),
        (5, "m", 3, SUNDAY_NIGHT, 0.5),
        (6, "m", 4, MONDAY, 0.3),
        (7, "m", 77, SUNDAY_NIGHT, 0.5),
        (8, "m", 5, MONDAY, 0.29),
        (9, "m", None, MONDAY, 0.8),
    ),
    "order_scenarios": table(
        "scenario_id shipping_mode_name payment_type sales order_item_discount_rate order_month",
        (1, None, None, None, None, None),
        (2, "Sea", "CARD", 0.25, 0.5, 12),
        (2, "Sea", "CARD", 0.25, 0.5, 12),
        (3, "Air", "bank", 10000.01, 1, 3),
        (4, "air", "CARD", 10000, 1, 4),
    ),
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), **TABLES)
    return lambda query: query(spark, data_dir)


def test_market_reports_break_ties_by_name_and_round_half_up(run):
    assert_result_equals(
        run(kpis.market_performance),
        (1, "North", 2, 50, 1, 160, 1, 0.63),
        (2, "South", 2, 50, -0.5, 800, 1, 0.13),
        (3, None, 1, 0, 0, None, None, None),
    )
    assert_result_equals(
        run(kpis.markets_by_otif),
        (1, None, 1, 0, None),
        (2, "North", 2, 50, 0.63),
        (3, "South", 2, 50, 0.13),
    )


def test_duplicate_customer_is_counted_once(run):
    assert_result_equals(
        run(analyses.customer_cost_to_serve),
        (10, "Retail", 1, 2, 1, 160, 1, -149, 1),
        (20, None, 2, 2, 1, 800, 1, -149, 2),
    )
    assert_result_equals(
        run(kpis.segment_profitability),
        (1, None, 2, 1, 800, 1, 0.13, 800, 50),
        (2, "Retail", 1, 1, 160, 1, 0.63, 160, 50),
    )


def test_top_categories_exclude_null_category(run):
    assert_result_equals(run(kpis.top_categories), (1, "Lamps", 100), (2, "Rugs", 100))
    assert_result_equals(
        run(kpis.top_category_trend),
        (JANUARY, 2024, 1, "January", "Lamps", 1, 1, 100, 10),
        (JANUARY, 2024, 1, "January", "Rugs", 1, 2, 60, -9),
        (FEBRUARY, 2024, 2, "February", "Rugs", 1, None, 40, 1),
    )


def test_cube_distinguishes_null_values_from_totals(run):
    assert_result_equals(
        run(analyses.kpi_slice_cube).filter("rolled_up IN (11, 15)"),
        (15, None, None, None, None, 6, 5, 33.33, 33.33, 965, 3),
        (11, None, None, None, None, 2, 2, 0, 0, 5, 1),
        (11, None, "North", None, None, 2, 1, 50, 50, 160, 1),
        (11, None, "South", None, None, 2, 2, 50, 50, 800, 1),
    )


def test_otif_trend_uses_calendar_month_windows(run):
    assert_result_equals(
        run(analyses.otif_monthly_trend),
        ("Air", JANUARY, 2, 50, 50, None),
        ("Air", FEBRUARY, 2, 50, 50, 0),
        ("Air", APRIL, 1, 0, 33.33, None),
    )


def test_order_is_otif_only_if_all_lines_are_otif(run):
    assert_result_equals(
        run(analyses.order_level_otif),
        (1, 2, 1, 1, 0, False, 2, 160, 100),
        (2, 1, 0, 1, 0, False, 1, 40, 40),
        (3, 1, 1, 0, 0, True, -2, 760, 0),
        (4, 1, 0, 0, 1, False, 0, 0, 0),
        (5, 1, 0, 0, 0, False, None, 5, 5),
    )


def test_promise_reset_uses_observed_days_and_prefers_shorter_on_ties(run):
    assert_result_equals(
        run(analyses.promise_reset_analysis),
        ("Air", "North", 2, 1, 50, 1, 3, 100),
        ("Air", "South", 2, 1, 50, 0, 2, 100),
    )


def test_lane_pareto_breaks_ties_by_key(run):
    assert_result_equals(
        run(analyses.late_lane_pareto),
        (1, 2, "Aa", "Bb", 2, 1, 1, 1, 50),
        (2, 1, "Bb", "Aa", 1, 1, 2, 2, 100),
    )


def test_open_line_interval_excludes_shipping_date(run):
    assert_result_equals(
        run(analyses.open_lines_daily),
        (date(2024, 1, 30), "Air", 2, 0, 160),
        (date(2024, 1, 31), "Air", 1, 1, 100),
        (FEBRUARY, "Air", 2, 1, 140),
    )


def test_product_hierarchy_includes_null_category_group(run):
    assert_result_equals(
        run(analyses.product_hierarchy_profit),
        (0, None, None, None, 5, 960, 2, 0.21, None, 40),
        (1, "Home", None, None, 5, 960, 2, 0.21, 100, 40),
        (2, "Home", "Lamps", None, 1, 100, 10, 10, 10.42, 100),
        (2, "Home", "Rugs", None, 2, 100, -8, -8, 10.42, 50),
        (2, "Home", None, None, 2, 760, None, None, 79.17, 0),
        (3, "Home", "Lamps", 11, 1, 100, 10, 10, 100, 100),
        (3, "Home", "Rugs", 12, 2, 100, -8, -8, 100, 50),
        (3, "Home", None, 13, 2, 760, None, None, 100, 0),
    )


def test_status_audit_reports_inconsistent_days_flags_and_dates(run):
    assert_result_equals(
        run(warehouse.status_consistency_audit),
        (LATE, "late", 2, 1, 1, 0),
        (ON_TIME, "on_time", 1, 1, 0, 0),
        (EARLY, "early", 1, 0, 0, 0),
        (CANCELLED, "on_time", 1, 0, 1, 1),
        (None, "unknown", 1, 0, 0, 0),
    )


def test_feed_constraints_measure_width_in_code_points_and_flag_invalid_dates(run):
    report_df = run(ingestion.feed_constraint_check)
    assert report_df.filter("violations = 0 AND first_feed_pos IS NULL").count() == 18
    assert_result_equals(
        report_df.filter("violations > 0"),
        ("not_null", "order_item_id", 1, 9),
        ("not_null", "order_id", 1, 5),
        ("not_null", "product_card_id", 2, 5),
        ("unique", "order_item_id", 3, 2),
        ("date", "order_date", 1, 4),
        ("width", "shipping_mode_name", 1, 6),
    )


def test_duplicate_report_distinguishes_exact_duplicates_from_updates(run):
    assert_result_equals(
        run(ingestion.feed_duplicate_report),
        (7, 3, 2, 1, 4, None, LATE, 2.5),
        (8, 2, 2, 5, 6, LATE, None, None),
    )


def test_trailing_spaces_and_nulls_count_as_attribute_conflicts(run):
    assert_result_equals(
        run(ingestion.dimension_attribute_conflicts),
        ("customer", 10, "customer_segment", 3, 2, 4),
    )


def test_key_lookup_is_null_safe_only_for_geography_and_picks_lowest_key(run):
    assert_result_equals(
        run(warehouse.feed_key_lookup),
        (1, 1, 1, 1, 1, None, 1),
        (2, 1, 1, 1, 1, None, 1),
        (4, 1, 1, None, None, None, 3),
        (5, 1, None, None, 3, 3, 2),
        (6, 1, None, None, 3, 3, 2),
        (9, None, None, None, 3, 3, 3),
    )


def test_customer_history_creates_new_version_when_values_revert(run):
    columns = (
        "version",
        "customer_segment",
        "valid_from_pos",
        "valid_to_pos",
        "is_current",
        "feed_rows",
    )
    assert_result_equals(
        run(warehouse.customer_history).select("customer_id", *columns),
        (10, 1, "Retail", None, 4, False, 2),
        (10, 2, "Retail ", 4, 5, False, 1),
        (10, 3, None, 5, 6, False, 1),
        (10, 4, "Retail", 6, None, True, 1),
        (20, 1, None, None, None, True, 0),
        (30, 1, None, 9, None, True, 1),
    )


def test_drift_report_bins_by_value_or_decile(run):
    # Delivered sales (40, 60, 100 and 760) each get their own bin; both new lines fall into the lowest bin.
    assert_result_equals(
        run(features.feature_drift_report).filter(
            "feature IN ('sales', 'customer_segment', 'shipping_mode_name')"
        ),
        ("customer_segment", 4, 2, 2, 0, 0),
        ("sales", 4, 2, 4, 0, 0.75 * log(4) + 3 * 0.2499 * log(2500)),
        ("shipping_mode_name", 4, 2, 2, 1, 0.5 * log(2) + 0.4999 * log(5000)),
    )


def test_scenario_features_apply_defaults_and_validate_ranges_and_allowed_values(run):
    columns = (
        "shipping_mode_name",
        "payment_type",
        "sales",
        "order_item_discount",
        "order_quarter",
        "is_valid",
    )
    assert_result_equals(
        run(features.scenario_features).select("scenario_id", *columns),
        (1, "Air", "bank", 120, 6, 1, True),
        (2, "Sea", "CARD", 0.25, 0.12, 4, True),
        (3, "Air", "bank", 10000.01, None, None, False),
        (4, "air", "CARD", 10000, None, None, False),
    )


def test_one_hot_indices_follow_code_point_order_and_are_null_for_unseen_values(run):
    assert_result_equals(
        run(features.one_hot_encode).filter(
            "feature IN ('shipping_mode_name', 'payment_type') AND scenario_id < 4"
        ),
        (1, "shipping_mode_name", "UNKNOWN", 1, None),
        (2, "shipping_mode_name", "Sea", 1, None),
        (3, "shipping_mode_name", "Air", 1, 0),
        (1, "payment_type", "UNKNOWN", 3, 1),
        (2, "payment_type", "CARD", 3, 0),
        (3, "payment_type", "bank", 3, 2),
    )


def test_probability_of_exactly_half_predicts_on_time(run):
    assert_result_equals(
        run(evaluation.classification_report),
        ("m", "late", 1, 1 / 2, 2 / 3, 2),
        ("m", "on-time", 2 / 3, 1, 4 / 5, 2),
        ("m", "accuracy", 3 / 4, 3 / 4, 3 / 4, 4),
        ("m", "macro avg", 5 / 6, 3 / 4, 11 / 15, 4),
        ("m", "weighted avg", 5 / 6, 3 / 4, 11 / 15, 4),
    )


def test_auc_is_null_for_single_class_month(run):
    assert_result_equals(
        run(evaluation.monthly_model_quality),
        ("m", date(2024, 3, 1), 3, 2 / 3, 1.9 / 3, 0.17, 0.75),
        ("m", APRIL, 1, 0, 0.3, 0.09, None),
    )


def test_lowest_threshold_is_selected_when_costs_tie(run):
    assert_result_equals(
        run(evaluation.mode_cost_thresholds), ("m", "Air", 4, 0.32, 25, 3, 25, 50)
    )


def test_worklist_breaks_ties_by_sales_and_keeps_unmatched_lines(run):
    week_start = date(2024, 3, 25)
    assert_result_equals(
        run(evaluation.expedite_worklist),
        ("m", week_start, 1, 1, 0.9, 1, 100, "Air"),
        ("m", week_start, 2, 2, 0.5, 1, 60, "Air"),
        ("m", week_start, 3, 3, 0.5, 2, 40, "Air"),
        ("m", week_start, 4, 77, 0.5, None, None, None),
        ("m", APRIL, 1, 4, 0.3, 3, 760, "Air"),
    )


def test_factor_values_require_at_least_fifty_lines(spark, tmp_path):
    counts_by_payment_type = {
        "CASH": (50, 10),
        "CARD": (50, 10),
        "DEBIT": (60, 20),
        "RARE": (49, 49),
        None: (50, 50),
    }
    lines = [
        {
            "payment_type": payment_type,
            "delivery_status": LATE if i < late_count else None,
        }
        for payment_type, (line_count, late_count) in counts_by_payment_type.items()
        for i in range(line_count)
    ]
    data_dir = write_tables(tmp_path, fact_orders=lines)
    rates_df = analyses.late_rate_by_factor(spark, data_dir).drop("factor")
    assert_result_equals(
        rates_df, ("CARD", 50, 10, 20), ("CASH", 50, 10, 20), ("DEBIT", 60, 20, 33.33)
    )
    assert_result_equals(
        analyses.lateness_spread(spark, data_dir),
        ("payment_type", 3, "CARD", "DEBIT", 20, 33.33, 13.33),
    )


def test_route_with_null_country_ranks_first_on_ties_and_has_null_label(
    spark, tmp_path
):
    geography_rows = table(
        "geography_key market country",
        (1, "North", "Aa"),
        (2, None, None),
        (3, None, "Cc"),
        (4, None, "Dd"),
    )
    fact_rows = table(
        "order_geography_key customer_geography_key days_for_shipping_real days_for_shipping_scheduled delivery_status",
        *[(1, 1, 3, 1, LATE), (1, 2, 3, 1, None), (1, 3, None, 1, LATE)] * 50,
        *[(1, 4, 9, 1, LATE)] * 49,
    )
    labelled_df = kpis.worst_routes_labelled(
        spark,
        write_tables(tmp_path, dim_geography=geography_rows, fact_orders=fact_rows),
    )
    assert_result_equals(
        labelled_df,
        (1, None, 2, 0),
        (2, "North → Aa", 2, 100),
        (3, "North → Cc", None, 100),
    )


def test_header_check_and_reconciliation_account_for_all_records(spark, tmp_path):
    records = table(
        "order_item_id order_id sales", (1, 1, 5), (1, 1, 7), (2, 1, None), (3, None, 9)
    )
    bad_header_csv = build_csv_extract(records[:1]).replace(b",Sales,", b",sales,")
    contents = [
        build_csv_extract(records),
        b"\n" + build_csv_extract(records, end="\r\n"),
        bad_header_csv,
        build_csv_extract([]),
    ]
    data_dir = write_tables(
        tmp_path, extract_files=table("file_id content", *enumerate(contents, 1))
    )
    assert_result_equals(
        ingestion.csv_header_check(spark, data_dir).drop("file_name"),
        (1, 4, "", "", True),
        (2, 4, "", "", True),
        (3, 1, "Sales", "sales", False),
        (4, 0, "", "", True),
    )
    assert_result_equals(
        ingestion.load_reconciliation(spark, data_dir),
        (1, 4, 1, 1, 2, 5, 7),
        (2, 4, 1, 3, 0, 0, 12),
        (3, 1, 1, 0, 0, 0, 0),
        (4, 0, 0, 0, 0, 0, 0),
    )
