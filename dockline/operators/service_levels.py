"""Detailed delivery performance metrics by slice, month, order, promised lead time, factor, lane and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.functions.arithmetic import percent, percent_of_rows, total_or_zero
from dockline.functions.delivery import (
    DELAY_DAYS,
    IS_CANCELLED,
    IS_DELIVERED,
    IS_LATE,
    IS_OTIF,
)
from dockline.functions.expressions import comma_separated, named_columns
from dockline.operators.kpis import TOTAL_PROFIT, TOTAL_SALES
from dockline.operators.ordering import with_running_totals
from dockline.operators.star import Star, fact_with_attributes, with_attributes

CUBE_DIMENSIONS = ("year", "market", "shipping_mode_name", "customer_segment")


def slice_cube(star: Star) -> DataFrame:
    """Compute the headline KPIs for all 16 grouping sets of year, market, shipping mode and segment.

    ``rolled_up`` is the grouping ID, with one bit per omitted column from year (8) down to segment (1).
    """
    additive_cols = ("lines", "otif_lines", "late_lines", "sales", "profit")
    order_cells = (
        fact_with_attributes(star, *CUBE_DIMENSIONS, how="left")
        .groupBy("order_id", *CUBE_DIMENSIONS)
        .agg(
            *named_columns(
                lines="count(*)",
                otif_lines=f"count_if({IS_OTIF})",
                late_lines=f"count_if({IS_LATE})",
                sales=TOTAL_SALES,
                profit=TOTAL_PROFIT,
            )
        )
    )
    # Counts of single-cell orders are additive and can be pre-aggregated. Only orders that span cells keep
    # their ID for the distinct count, so only they are expanded individually by the cube.
    multi_cell_order_id = (
        "if(count(*) OVER (PARTITION BY order_id) > 1, order_id, NULL)"
    )
    cells = (
        order_cells.select("*", *named_columns(straddling_id=multi_cell_order_id))
        .groupBy("straddling_id", *CUBE_DIMENSIONS)
        .agg(
            *named_columns(
                contained="count_if(straddling_id IS NULL)",
                **{c: f"sum({c})" for c in additive_cols},
            )
        )
    )
    metrics = {
        "lines": "sum(lines)",
        "orders": "sum(contained) + count(DISTINCT straddling_id)",
        "otif_rate_pct": percent("sum(otif_lines)", "sum(lines)"),
        "late_pct": percent("sum(late_lines)", "sum(lines)"),
        "total_sales": "CAST(sum(sales) AS decimal(22,2))",
        "total_profit": "CAST(sum(profit) AS decimal(22,2))",
    }
    cube = cells.cube(*CUBE_DIMENSIONS).agg(
        *named_columns(rolled_up="int(grouping_id())", **metrics)
    )
    return cube.select("rolled_up", *CUBE_DIMENSIONS, *metrics)


def otif_trend(star: Star) -> DataFrame:
    """Compute each shipping mode's monthly OTIF rate, trailing three-month rate and month-over-month change."""
    monthly = (
        fact_with_attributes(star, "shipping_mode_name", "order_day")
        .groupBy(
            "shipping_mode_name", *named_columns(period="trunc(order_day, 'month')")
        )
        .agg(*named_columns(lines="count(*)", otif=f"count_if({IS_OTIF})"))
    )
    month_window = (
        "PARTITION BY shipping_mode_name ORDER BY year(period) * 12 + month(period)"
    )
    trailing_window = f"OVER ({month_window} RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)"
    previous_month_window = (
        f"OVER ({month_window} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    )
    return monthly.select(
        "*",
        *named_columns(
            trailing_otif=f"sum(otif) {trailing_window}",
            trailing_lines=f"sum(lines) {trailing_window}",
            previous_otif=f"sum(otif) {previous_month_window}",
            previous_lines=f"sum(lines) {previous_month_window}",
        ),
    ).select(
        "shipping_mode_name",
        "period",
        "lines",
        *named_columns(
            otif_rate_pct=percent("otif", "lines"),
            trailing_otif_pct=percent("trailing_otif", "trailing_lines"),
            change_points=_percentage_point_diff(
                "otif", "lines", "previous_otif", "previous_lines"
            ),
        ),
    )


def order_otif(fact: DataFrame) -> DataFrame:
    """Aggregate to one row per order. An order is on time and in full (OTIF) only if all of its lines are."""
    return fact.groupBy("order_id").agg(
        *named_columns(
            lines="count(*)",
            otif_lines=f"count_if({IS_OTIF})",
            late_lines=f"count_if({IS_LATE})",
            cancelled_lines=f"count_if({IS_CANCELLED})",
            is_otif=f"count_if({IS_OTIF}) = count(*)",
            worst_delay_days=f"max({DELAY_DAYS})",
            total_sales=total_or_zero("sales"),
            sales_at_fault=total_or_zero(f"if({IS_OTIF}, NULL, sales)"),
        )
    )


def recommend_promised_days(star: Star, target_pct: int = 90) -> DataFrame:
    """Find the shortest lead time that ``target_pct`` of delivered lines would meet, per shipping mode and market.

    Exact percentiles are computed from a histogram of shipping days, which avoids sorting the order lines.
    """
    keys = ("shipping_mode_name", "market")
    histogram = (
        fact_with_attributes(star, *keys)
        .filter(f"{IS_DELIVERED} AND {DELAY_DAYS} IS NOT NULL")
        .groupBy(
            *keys,
            *named_columns(
                taken="int(days_for_shipping_real)",
                promised="int(days_for_shipping_scheduled)",
            ),
        )
        .agg(*named_columns(frequency="count(*)"))
    )
    cumulative_counts = histogram.select(
        "*",
        *named_columns(
            total=f"sum(frequency) OVER (PARTITION BY {comma_separated(keys)})",
            at_most=f"sum(frequency) OVER (PARTITION BY {comma_separated(keys)} ORDER BY taken)",
            same_promise=f"sum(frequency) OVER (PARTITION BY {comma_separated(keys)}, promised)",
        ),
    )
    target_filter = f"FILTER (WHERE 100 * at_most >= {target_pct} * total)"
    return cumulative_counts.groupBy(*keys).agg(
        *named_columns(
            lines="sum(frequency)",
            usual_promise_days="min_by(promised, struct(-same_promise, promised))",
            on_time_pct=percent(
                "sum(if(taken <= promised, frequency, 0))", "sum(frequency)"
            ),
            median_days="min(taken) FILTER (WHERE 2 * at_most >= total)",
            needed_promise_days=f"min(taken) {target_filter}",
            on_time_pct_after=percent(
                f"min(at_most) {target_filter}", "sum(frequency)"
            ),
        )
    )


def late_rates(star: Star, min_lines: int = 50) -> DataFrame:
    """Compute the late rate for each value of six factors, keeping values with at least ``min_lines`` lines."""
    attributes = (
        "market",
        "shipping_mode_name",
        "customer_segment",
        "category_name",
        "quarter",
    )
    factors = [*attributes, "payment_type"]
    return (
        fact_with_attributes(star, *attributes, how="left")
        .select(
            named_columns(
                is_late=IS_LATE, **{name: f"string({name})" for name in factors}
            )
        )
        .unpivot("is_late", factors, "factor", "value")
        .filter("value IS NOT NULL")
        .groupBy("factor", "value")
        .agg(
            *named_columns(
                lines="count(*)",
                late_lines="count_if(is_late)",
                late_pct=percent_of_rows("is_late"),
            )
        )
        .filter(f"lines >= {min_lines}")
    )


def lateness_spread(rates: DataFrame) -> DataFrame:
    """Return the best and worst value of each ``late_rates`` factor, and their spread in percentage points.

    A narrow spread on every factor means that lateness is systemic.
    """
    rate_struct = "struct(value, late_lines, lines)"
    extremes = rates.groupBy("factor").agg(
        *named_columns(
            value_count="count(*)",
            best=f"min_by({rate_struct}, struct(late_lines / lines, value))",
            worst=f"min_by({rate_struct}, struct(-late_lines / lines, value))",
        )
    )
    return extremes.select(
        "factor",
        "value_count",
        *named_columns(
            best_value="best.value",
            worst_value="worst.value",
            min_late_pct=percent("best.late_lines", "best.lines"),
            max_late_pct=percent("worst.late_lines", "worst.lines"),
            spread_points=_percentage_point_diff(
                "worst.late_lines", "worst.lines", "best.late_lines", "best.lines"
            ),
        ),
    )


def lane_pareto(star: Star) -> DataFrame:
    """Rank city-to-city lanes that have late lines by descending late count, and add their cumulative share."""
    lane_keys = ("order_geography_key", "customer_geography_key")
    counts = (
        star["fact_orders"]
        .groupBy(*lane_keys)
        .agg(*named_columns(lines="count(*)", late_lines=f"count_if({IS_LATE})"))
        .filter("late_lines > 0")
    )
    ranked_lanes = with_running_totals(
        with_attributes(
            counts,
            star,
            "origin_city",
            "destination_city",
            row_id=comma_separated(lane_keys),
        ),
        [F.desc("late_lines"), *lane_keys],
        position="1",
        cumulative_late_lines="late_lines",
    )
    total_late_lines = ranked_lanes.selectExpr("coalesce(sum(late_lines), 0)").first()[
        0
    ]
    return ranked_lanes.select(
        *lane_keys,
        "origin_city",
        "destination_city",
        "lines",
        "late_lines",
        "position",
        "cumulative_late_lines",
        *named_columns(
            cumulative_late_pct=percent("cumulative_late_lines", f"{total_late_lines}L")
        ),
    )


def open_lines(star: Star) -> DataFrame:
    """Compute the daily backlog per shipping mode: lines ordered but not yet shipped, and how many are overdue.

    Each line changes the counts on at most three days, so the days in between are forward-filled from a
    running sum per mode instead of exploding every line by day.
    """
    intervals = (
        fact_with_attributes(star, "shipping_mode_name", "order_day", "shipping_day")
        .filter(f"{IS_CANCELLED} IS NOT TRUE AND order_day < shipping_day")
        .groupBy(
            "shipping_mode_name",
            "order_day",
            "shipping_day",
            "days_for_shipping_scheduled",
        )
        .agg(*named_columns(lines="count(*)", sales=total_or_zero("sales")))
    )
    # least() skips nulls, so a line with no scheduled lead time is due on its shipping day.
    due_day = "greatest(order_day, least(date_add(order_day, days_for_shipping_scheduled), shipping_day))"
    deltas = intervals.selectExpr(
        "shipping_mode_name",
        f"""stack(3,
            order_day, lines, 0L, sales,
            {due_day}, 0L, lines, NULL,
            shipping_day, -lines, -lines, -sales
        ) AS (day, opened, fell_due, sales)""",
    )
    daily_deltas = deltas.groupBy("shipping_mode_name", "day").agg(
        *named_columns(
            opened="sum(opened)", fell_due="sum(fell_due)", sales="sum(sales)"
        )
    )
    day_window = "OVER (PARTITION BY shipping_mode_name ORDER BY day)"
    backlog = daily_deltas.select(
        "shipping_mode_name",
        "day",
        *named_columns(
            next_change=f"lead(day) {day_window}",
            open_lines=f"sum(opened) {day_window}",
            overdue_lines=f"sum(fell_due) {day_window}",
            open_sales=f"CAST(sum(sales) {day_window} AS decimal(22,2))",
        ),
    )
    return (
        backlog.filter("open_lines > 0")
        .select(
            "*",
            *named_columns(
                elapsed="explode(sequence(0, datediff(next_change, day) - 1))"
            ),
        )
        .select("*", *named_columns(full_date="date_add(day, elapsed)"))
        .select(
            "full_date",
            "shipping_mode_name",
            "open_lines",
            "overdue_lines",
            "open_sales",
        )
        .join(star["dim_date"], "full_date", "left_semi")
    )


def _percentage_point_diff(
    count: str, total: str, other_count: str, other_total: str
) -> str:
    """Build a SQL expression for the exact difference between two percentages, rounded only once."""
    total, other_total = (
        f"CAST({expr} AS decimal(15,0))" for expr in (total, other_total)
    )
    return percent(
        f"{count} * {other_total} - {other_count} * {total}", f"{total} * {other_total}"
    )
