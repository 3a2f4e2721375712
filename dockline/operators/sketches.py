"""Approximate aggregates from mergeable sketches, using one scan and a shuffle size independent of row count."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from dockline.functions.delivery import DELAY_DAYS, IS_LATE
from dockline.functions.expressions import comma_separated, named_columns
from dockline.operators.star import Star, fact_with_attributes

# 2^14 buckets give a standard error of about 0.8% in 8 KB.
DISTINCT_COUNT_PRECISION = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# This many counters keep the error in each key's count below 0.05% of the total row count.
TRACKED_KEYS = 6000


def monthly_reach(star: Star) -> DataFrame:
    """Compute the line count and HyperLogLog sketches of distinct orders and customers per segment and month."""
    return (
        fact_with_attributes(star, "customer_id", "customer_segment", "order_day")
        .groupBy("customer_segment", *named_columns(month="trunc(order_day, 'month')"))
        .agg(
            *named_columns(
                lines="count(*)",
                orders=f"hll_sketch_agg(order_id, {DISTINCT_COUNT_PRECISION})",
                customers=f"hll_sketch_agg(customer_id, {DISTINCT_COUNT_PRECISION})",
            )
        )
    )


def reach_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Merge ``monthly_reach`` sketches to estimate distinct orders and customers per month, per year and overall."""
    periods_expr = "stack(3, 'month', month, 'year', trunc(month, 'year'), 'all', NULL) AS (grain, period)"
    return (
        monthly_sketches.selectExpr("*", periods_expr)
        .groupBy("customer_segment", "grain", "period")
        .agg(
            *named_columns(
                lines="sum(lines)",
                approx_orders="hll_sketch_estimate(hll_union_agg(orders))",
                approx_customers="hll_sketch_estimate(hll_union_agg(customers))",
            )
        )
    )


def mode_quantiles(
    star: Star, quantiles: Sequence[float] = (0.05, 0.50, 0.90, 0.99)
) -> DataFrame:
    """Compute approximate ``quantiles`` of delay, sales and profit per shipping mode."""
    measures = {
        "delay": DELAY_DAYS,
        "sales": "sales",
        "profit": "order_profit_per_order",
    }
    quantile_array = (
        f"array({comma_separated(f'{quantile}D' for quantile in quantiles)})"
    )
    summaries = {name: f"""named_struct(
            'value_count', count({expr}),
            'estimates', percentile_approx(double({expr}), {quantile_array}, {QUANTILE_ACCURACY})
        )""" for name, expr in measures.items()}
    return (
        fact_with_attributes(star, "shipping_mode_name")
        .groupBy("shipping_mode_name")
        .agg(*named_columns(**summaries))
        .unpivot("shipping_mode_name", list(measures), "measure", "summary")
        .selectExpr("*", "posexplode(summary.estimates) AS (level, estimate)")
        .select(
            "shipping_mode_name",
            "measure",
            *named_columns(
                quantile=f"CAST({quantile_array}[level] AS decimal(3,2))",
                value_count="summary.value_count",
                estimate="CAST(estimate AS decimal(12,2))",
            ),
        )
    )


def late_heavy_hitters(
    fact: DataFrame, min_share: float = 0.005, tolerance: float = 0.0005
) -> DataFrame:
    """Find the customers, products and origins that each account for at least ``min_share`` of all late lines.

    Counts are approximate, so keys estimated up to ``tolerance`` below ``min_share`` are also returned.
    """
    key_cols = {
        "customer": "customer_key",
        "product": "product_key",
        "origin": "order_geography_key",
    }
    max_candidates = math.ceil(1 / (min_share - 2 * tolerance))
    top_k_exprs = {
        kind: f"approx_top_k({key}, {max_candidates}, {TRACKED_KEYS})"
        for kind, key in key_cols.items()
    }
    return (
        fact.filter(IS_LATE)
        .agg(*named_columns(total_late_lines="count(*)", **top_k_exprs))
        .unpivot("total_late_lines", list(key_cols), "kind", "leaders")
        .selectExpr(
            "kind",
            "inline(leaders) AS (member_key, approx_late_lines)",
            "total_late_lines",
        )
        .filter(
            f"member_key IS NOT NULL AND approx_late_lines >= {min_share - tolerance}D * total_late_lines"
        )
    )
