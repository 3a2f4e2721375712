"""Datasets for the dashboard charts. Each function takes a KPI view, either live or from a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.functions.arithmetic import total_or_zero
from dockline.functions.expressions import named_columns
from dockline.operators.kpis import PROBLEM_ROUTES
from dockline.operators.ordering import with_rank
from dockline.session import checkpointed


def top_categories(demand: DataFrame, top_n: int = 8) -> DataFrame:
    """Return the ``top_n`` non-null categories ranked by total sales across all months."""
    sort_columns = [F.desc("total_sales"), "category_name"]
    totals = (
        demand.filter("category_name IS NOT NULL")
        .groupBy("category_name")
        .agg(*named_columns(total_sales=total_or_zero("sales")))
    )
    return with_rank(totals.orderBy(sort_columns).limit(top_n), sort_columns)


def top_category_trend(demand: DataFrame, top_n: int = 8) -> DataFrame:
    """Return monthly demand for the ``top_n`` categories, with the first day of the month as ``period``."""
    demand = checkpointed(demand)
    return demand.join(
        top_categories(demand, top_n), "category_name", "left_semi"
    ).select(
        *named_columns(
            period="date(try_make_timestamp_ntz(year, month_number, 1, 0, 0, 0))"
        ),
        *demand.columns,
    )


def labelled_routes(routes: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the ``top_n`` worst routes with an "origin → destination" label."""
    return (
        PROBLEM_ROUTES.with_position(routes)
        .filter(f"position <= {top_n}")
        .select(
            "position",
            *named_columns(
                route_label="concat(origin_market, ' → ', destination_country)"
            ),
            "avg_delay_days",
            "late_pct",
        )
    )


def markets_by_otif(markets: DataFrame) -> DataFrame:
    """Rank markets by OTIF rate in ascending order."""
    metrics = markets.select("market", "volume", "otif_rate_pct", "margin_pct")
    return with_rank(metrics, ["otif_rate_pct", "market"])
