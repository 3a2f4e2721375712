"""Queries for the KPI views and the dashboard charts derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockline.operators import charts, kpis
from dockline.sources.warehouse import open_warehouse


def delivery_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's delay and its on-time, OTIF, late and cancelled flags."""
    return kpis.delivery_flags(open_warehouse(spark, data_dir)["fact_orders"])


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten headline delivery and profit KPIs for the whole network."""
    return kpis.network_summary(open_warehouse(spark, data_dir))


def shipping_mode_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shipping mode's performance against its promised lead time, highest volume first."""
    return kpis.MODE_SCORECARD.report(open_warehouse(spark, data_dir))


def market_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report OTIF, delay and margin per origin market, highest volume first."""
    return kpis.MARKETS.report(open_warehouse(spark, data_dir))


def category_demand_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand by order month and category, ranked by sales within each month."""
    demand = kpis.monthly_demand(open_warehouse(spark, data_dir))
    return kpis.DEMAND.with_position(demand).select(*demand.columns, "position")


def top_problem_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty market-to-country routes with the highest mean delay."""
    return kpis.PROBLEM_ROUTES.report(open_warehouse(spark, data_dir))


def segment_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, customers, margin and lateness per customer segment, most profitable first."""
    return kpis.SEGMENTS.report(open_warehouse(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight product categories by sales."""
    return charts.top_categories(kpis.monthly_demand(open_warehouse(spark, data_dir)))


def top_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly demand for the top eight categories by sales."""
    return charts.top_category_trend(
        kpis.monthly_demand(open_warehouse(spark, data_dir))
    )


def worst_routes_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen worst-performing routes with display labels."""
    return charts.labelled_routes(kpis.problem_routes(open_warehouse(spark, data_dir)))


def markets_by_otif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank markets by OTIF rate in ascending order."""
    return charts.markets_by_otif(
        kpis.market_performance(open_warehouse(spark, data_dir))
    )
