"""Tests that compare approximate aggregations with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from dockline.operators import sketches
from dockline.queries import analyses
from tests.builders import write_tables
from tests.compare import connect_duckdb


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_segment_reach_is_within_five_percent(spark, data_dir):
    exact_result = connect_duckdb(data_dir).sql("""
        SELECT customer_segment, grain, date_trunc(nullif(grain, 'all'), full_date)::DATE,
            count(*), count(DISTINCT order_id), count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain FROM fact_orders)
        JOIN dim_customer USING (customer_key)
        JOIN dim_date ON date_key = order_date_key
        GROUP BY ALL
    """)
    expected = {row[:3]: row[3:] for row in exact_result.fetchall()}
    estimated = {
        row[:3]: row[3:]
        for row in analyses.approx_segment_reach(spark, data_dir).collect()
    }
    assert estimated.keys() == expected.keys()
    for group, (line_count, *distinct_counts) in expected.items():
        assert estimated[group][0] == line_count
        assert list(estimated[group][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    harsh_spark, data_dir
):
    exact_result = connect_duckdb(data_dir).sql("""
        SELECT shipping_mode_name, measure, list(value ORDER BY value)
        FROM (
            SELECT shipping_mode_name, unnest(['delay', 'sales', 'profit']) AS measure,
                days_for_shipping_real::INT - days_for_shipping_scheduled AS delay,
                unnest([delay, sales, order_profit_per_order]) AS value
            FROM fact_orders JOIN dim_shipping_mode USING (shipping_mode_key)
        )
        WHERE value IS NOT NULL
        GROUP BY ALL
    """)
    observed = {
        (mode, measure): values for mode, measure, values in exact_result.fetchall()
    }
    estimates = analyses.approx_mode_quantiles(harsh_spark, data_dir).collect()
    assert len(estimates) == 4 * len(observed)
    for mode, measure, quantile, count, estimate in estimates:
        values = observed[mode, measure]
        assert count == len(values)
        assert estimate in values
        assert bisect_left(values, estimate) <= (float(quantile) + 0.005) * count
        assert bisect_right(values, estimate) >= (float(quantile) - 0.005) * count


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    line_count = 400_000
    frequency_per_thousand = {-1: 300, -2: 5, -3: 3, None: 100}
    key_expr = "CASE WHEN at < 300 THEN -1 WHEN at < 305 THEN -2 WHEN at < 308 THEN -3 WHEN at >= 408 THEN id END"
    fact_df = (
        spark.range(line_count, numPartitions=6)
        .selectExpr("id", "id % 1000 AS at")
        .selectExpr(
            f"{key_expr} AS customer_key",
            "id AS product_key",
            "id % 200 AS order_geography_key",
            "'Late delivery' AS delivery_status",
        )
    )
    heavy_hitters = sketches.late_heavy_hitters(fact_df).collect()
    expected = {
        ("customer", key): frequency_per_thousand[key] * line_count // 1000
        for key in (-1, -2)
    }
    expected |= {("origin", key): line_count // 200 for key in range(200)}
    assert {row[:2]: row.approx_late_lines for row in heavy_hitters} == pytest.approx(
        expected, abs=0.001 * line_count
    )
    assert {row.total_late_lines for row in heavy_hitters} == {line_count}


def test_empty_input_returns_no_estimates(spark, tmp_path):
    empty_dir = write_tables(tmp_path)
    for query in (
        analyses.approx_segment_reach,
        analyses.approx_mode_quantiles,
        analyses.approx_late_heavy_hitters,
    ):
        assert query(spark, empty_dir).collect() == []
