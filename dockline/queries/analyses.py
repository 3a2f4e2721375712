"""Exact and approximate analyses of delivery performance and profitability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockline.operators import profitability, service_levels, sketches
from dockline.session import materialize
from dockline.sources.warehouse import open_warehouse


def kpi_slice_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs for every combination of year, market, shipping mode and segment."""
    return service_levels.slice_cube(open_warehouse(spark, data_dir))


def otif_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shipping mode's monthly OTIF rate, trailing-quarter rate and month-over-month change."""
    return service_levels.otif_trend(open_warehouse(spark, data_dir))


def order_level_otif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OTIF at the order level, where an order fails if any of its lines fails."""
    return service_levels.order_otif(open_warehouse(spark, data_dir)["fact_orders"])


def promise_reset_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest promised lead time that would be met 90% of the time, per shipping mode and market."""
    return service_levels.recommend_promised_days(open_warehouse(spark, data_dir))


def late_rate_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late rate for each market, shipping mode, segment, category, payment type and quarter."""
    return service_levels.late_rates(open_warehouse(spark, data_dir))


def lateness_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the late-rate spread within six factors to show whether lateness is systemic or factor-specific."""
    return service_levels.lateness_spread(late_rate_by_factor(spark, data_dir))


def late_lane_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank city-to-city lanes by late line count, with the cumulative share of all late lines."""
    return service_levels.lane_pareto(open_warehouse(spark, data_dir))


def open_lines_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unshipped and overdue order lines per day and shipping mode."""
    return service_levels.open_lines(open_warehouse(spark, data_dir))


def customer_cost_to_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by profit net of late-delivery costs."""
    return profitability.cost_to_serve(open_warehouse(spark, data_dir))


def product_hierarchy_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, margin and lateness by department, category and product, with subtotals."""
    return profitability.product_hierarchy(open_warehouse(spark, data_dir))


def approx_segment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers per segment from materialized monthly sketches."""
    return sketches.reach_by_period(
        materialize(sketches.monthly_reach(open_warehouse(spark, data_dir)))
    )


def approx_mode_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of delay, sales and profit per shipping mode."""
    return sketches.mode_quantiles(open_warehouse(spark, data_dir))


def approx_late_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers, products and origins account for a large share of late deliveries."""
    return sketches.late_heavy_hitters(open_warehouse(spark, data_dir)["fact_orders"])
