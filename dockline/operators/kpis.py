"""The six KPI views. All rates are per order line.

Each view is one SQL statement with table placeholders in braces, so the same definition works for DataFrames, a
session and a catalog. Order lines are pre-aggregated by foreign key before joining to a dimension that can grow,
which reduces the shuffle size and avoids key skew.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.errors import UnknownViewError
from dockline.functions.arithmetic import (
    mean,
    percent,
    percent_of_rows,
    population_deviation,
    ratio,
)
from dockline.functions.delivery import (
    DELAY_DAYS,
    IS_CANCELLED,
    IS_LATE,
    IS_ON_TIME,
    IS_OTIF,
    flag,
)
from dockline.functions.expressions import comma_separated, named_columns
from dockline.operators.ordering import with_rank
from dockline.operators.star import Star

TOTAL_SALES = "sum(sales)"
TOTAL_PROFIT = "sum(order_profit_per_order)"
MARGIN_PCT = percent(TOTAL_PROFIT, TOTAL_SALES)

MONTH_COLUMNS = ("year", "month_number", "month_name")
ROUTE_COLUMNS = ("origin_market", "destination_country")

# The distinct count runs in a subquery so that only the order IDs are shuffled. In the main aggregate,
# it would force every partial sum to be shuffled once per order.
_SUMMARY_SQL = f"""
SELECT count(*) AS total_order_lines,
    (SELECT count(DISTINCT order_id) FROM {{fact_orders}}) AS total_orders,
    {percent_of_rows(IS_OTIF)} AS otif_rate_pct,
    {percent_of_rows(IS_LATE)} AS late_delivery_rate_pct,
    {percent_of_rows(IS_CANCELLED)} AS cancellation_rate_pct,
    {mean(DELAY_DAYS)} AS avg_transit_variance_days,
    {population_deviation(DELAY_DAYS)} AS stddev_transit_variance,
    {TOTAL_SALES} AS total_sales,
    {TOTAL_PROFIT} AS total_profit,
    {MARGIN_PCT} AS overall_margin_pct
FROM {{fact_orders}}
"""

_MODE_SCORECARD_SQL = f"""
SELECT shipping_mode_name,
    count(*) AS volume,
    {percent_of_rows(IS_ON_TIME)} AS on_time_pct,
    {mean("days_for_shipping_real")} AS avg_actual_days,
    {mean("days_for_shipping_scheduled")} AS avg_scheduled_days,
    {mean(DELAY_DAYS)} AS avg_delay_days,
    {percent_of_rows(IS_LATE)} AS late_pct,
    {TOTAL_PROFIT} AS total_profit,
    {mean("order_item_profit_ratio", scale=4)} AS avg_profit_ratio
FROM {{fact_orders}} JOIN {{dim_shipping_mode}} USING (shipping_mode_key)
GROUP BY shipping_mode_name
"""

_MARKETS_SQL = f"""
SELECT market,
    count(*) AS volume,
    {percent_of_rows(IS_OTIF)} AS otif_rate_pct,
    {mean(DELAY_DAYS)} AS avg_delay_days,
    {TOTAL_SALES} AS total_sales,
    {TOTAL_PROFIT} AS total_profit,
    {MARGIN_PCT} AS margin_pct
FROM {{fact_orders}} JOIN {{dim_geography}} ON order_geography_key = geography_key
GROUP BY market
"""

_DEMAND_SQL = f"""
WITH per_product AS (
    SELECT {comma_separated(MONTH_COLUMNS)}, product_key, count(*) AS lines, sum(order_item_quantity) AS units,
        {TOTAL_SALES} AS product_sales, {TOTAL_PROFIT} AS product_profit
    FROM {{fact_orders}} JOIN {{dim_date}} ON order_date_key = date_key
    GROUP BY {comma_separated(MONTH_COLUMNS)}, product_key
)
SELECT {comma_separated(MONTH_COLUMNS)}, category_name,
    sum(lines) AS order_lines,
    sum(units) AS units_sold,
    CAST(sum(product_sales) AS decimal(22,2)) AS sales,
    CAST(sum(product_profit) AS decimal(22,2)) AS profit
FROM per_product JOIN {{dim_product}} USING (product_key)
GROUP BY {comma_separated(MONTH_COLUMNS)}, category_name
"""

# Two distinct counts in one aggregate would expand every row threefold. Only the (customer, order) pairs are
# joined to dim_customer without pre-aggregation; adaptive query execution handles customer skew in that join.
_SEGMENTS_SQL = f"""
WITH per_key AS (
    SELECT customer_key, count(*) AS lines, count_if({IS_LATE}) AS late_lines,
        {TOTAL_SALES} AS sales, {TOTAL_PROFIT} AS profit
    FROM {{fact_orders}} GROUP BY customer_key
), sums AS (
    SELECT customer_segment, count(DISTINCT customer_id) AS unique_customers,
        sum(lines) AS all_lines, sum(late_lines) AS all_late_lines,
        CAST(sum(sales) AS decimal(22,2)) AS total_sales, CAST(sum(profit) AS decimal(22,2)) AS total_profit
    FROM per_key JOIN {{dim_customer}} USING (customer_key) GROUP BY customer_segment
), orders AS (
    SELECT customer_segment AS segment, count(DISTINCT order_id) AS unique_orders
    FROM {{fact_orders}} JOIN {{dim_customer}} USING (customer_key) GROUP BY customer_segment
)
SELECT customer_segment, unique_orders, unique_customers, total_sales, total_profit,
    {percent("total_profit", "total_sales")} AS margin_pct,
    {ratio("total_sales", "unique_customers")} AS avg_sales_per_customer,
    {percent("all_late_lines", "all_lines")} AS late_pct
FROM sums JOIN orders ON customer_segment <=> segment
"""


def _build_routes_sql(min_lines: int = 50, top_n: int = 20) -> str:
    return f"""
    SELECT origin.market AS origin_market, destination.country AS destination_country,
        count(*) AS shipment_count,
        {mean(DELAY_DAYS)} AS avg_delay_days,
        {percent_of_rows(IS_LATE)} AS late_pct
    FROM {{fact_orders}}
    JOIN {{dim_geography}} AS origin ON order_geography_key = origin.geography_key
    JOIN {{dim_geography}} AS destination ON customer_geography_key = destination.geography_key
    GROUP BY origin.market, destination.country
    HAVING count(*) >= {min_lines}
    ORDER BY avg_delay_days DESC, {comma_separated(ROUTE_COLUMNS)}
    LIMIT {top_n}
    """


def delivery_flags(fact_df: DataFrame) -> DataFrame:
    """Return each order line's delay and the four 0/1 delivery flags used by the KPIs."""
    return fact_df.select(
        "order_item_id",
        *named_columns(
            delay_days=DELAY_DAYS,
            is_on_time=flag(IS_ON_TIME),
            is_otif=flag(IS_OTIF),
            is_late=flag(IS_LATE),
            is_cancelled=flag(IS_CANCELLED),
        ),
    )


def network_summary(star: Star) -> DataFrame:
    """Return one row with the ten headline KPIs across all order lines."""
    return _run_sql(_SUMMARY_SQL, star)


def mode_scorecard(star: Star) -> DataFrame:
    """Return volume, on-time performance and profit per shipping mode. Cancelled lines can count as on time."""
    return _run_sql(_MODE_SCORECARD_SQL, star)


def market_performance(star: Star) -> DataFrame:
    """Return OTIF rate, delay and margin per origin market."""
    return _run_sql(_MARKETS_SQL, star)


def monthly_demand(star: Star) -> DataFrame:
    """Return line count, units, sales and profit per order month and product category."""
    return _run_sql(_DEMAND_SQL, star)


def aggregate_demand(lines_df: DataFrame) -> DataFrame:
    """Aggregate monthly demand from order lines that already have month and category columns."""
    return lines_df.groupBy(*MONTH_COLUMNS, "category_name").agg(
        *named_columns(
            order_lines="count(*)",
            units_sold="sum(order_item_quantity)",
            sales=TOTAL_SALES,
            profit=TOTAL_PROFIT,
        )
    )


def problem_routes(star: Star, min_lines: int = 50, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` market-to-country routes by mean delay, among those with at least ``min_lines`` lines."""
    return _run_sql(_build_routes_sql(min_lines, top_n), star)


def segment_profitability(star: Star) -> DataFrame:
    """Return order count, customer count, margin and late rate per customer segment."""
    return _run_sql(_SEGMENTS_SQL, star)


def _run_sql(statement: str, star: Star) -> DataFrame:
    tables = {table: star[table] for table in re.findall(r"\{(\w+)\}", statement)}
    return star["fact_orders"].sparkSession.sql(statement, **tables)


@dataclass(frozen=True)
class KpiView:
    """A KPI view's public name, SQL statement and display order.

    Rows are sorted by the ``sections`` columns, then by the ``highest`` metric descending, then by ``labels``.
    """

    name: str
    statement: str
    highest: str
    labels: tuple[str, ...] = ()
    sections: tuple[str, ...] = ()

    @property
    def key(self) -> tuple[str, ...]:
        """The columns that uniquely identify a row of the view."""
        return *self.sections, *self.labels

    def query(self, star: Star) -> DataFrame:
        """Run the view's SQL against ``star``."""
        return _run_sql(self.statement, star)

    def definition(self, table_names: Mapping[str, str]) -> str:
        """Return the view's SQL with ``table_names`` substituted and an ORDER BY clause for display."""
        order_by = comma_separated(
            [*self.sections, f"{self.highest} DESC", *self.labels]
        )
        return f"SELECT * FROM ({self.statement.format_map(table_names)}) ORDER BY {order_by}"

    def in_order(self, df: DataFrame) -> DataFrame:
        """Sort ``df`` in this view's display order."""
        return df.orderBy(*self.sections, *self._order())

    def with_position(self, df: DataFrame) -> DataFrame:
        """Add ``position``, the 1-based row number within each section."""
        return with_rank(df, self._order(), within=self.sections)

    def report(self, star: Star) -> DataFrame:
        """Run the view against ``star`` and add each row's ``position``."""
        return self.with_position(self.query(star))

    def _order(self) -> list[Column | str]:
        return [F.desc(self.highest), *self.labels]


SUMMARY = KpiView("vw_kpi_summary", _SUMMARY_SQL, "total_order_lines")
MODE_SCORECARD = KpiView(
    "vw_shipping_mode_scorecard", _MODE_SCORECARD_SQL, "volume", ("shipping_mode_name",)
)
MARKETS = KpiView("vw_market_performance", _MARKETS_SQL, "volume", ("market",))
DEMAND = KpiView(
    "vw_category_demand_monthly",
    _DEMAND_SQL,
    "sales",
    ("category_name",),
    MONTH_COLUMNS,
)
PROBLEM_ROUTES = KpiView(
    "vw_top_problem_routes", _build_routes_sql(), "avg_delay_days", ROUTE_COLUMNS
)
SEGMENTS = KpiView(
    "vw_customer_segment_profitability",
    _SEGMENTS_SQL,
    "total_profit",
    ("customer_segment",),
)
VIEWS = (SUMMARY, MODE_SCORECARD, MARKETS, DEMAND, PROBLEM_ROUTES, SEGMENTS)


def get_view(name: str) -> KpiView:
    """Look up a view by its public name."""
    for view in VIEWS:
        if view.name == name:
            return view
    known_names = ", ".join(view.name for view in VIEWS)
    raise UnknownViewError(
        f"There is no view named {name!r}. The views are: {known_names}."
    )
