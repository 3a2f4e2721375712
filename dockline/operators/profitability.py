"""Profitability by customer and by level of the product hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.functions.arithmetic import percent, total_or_zero
from dockline.functions.delivery import IS_LATE
from dockline.functions.expressions import comma_separated, named_columns
from dockline.functions.risk import DEFAULT_COSTS
from dockline.operators.joins import Lookup, join_on, join_lookups
from dockline.operators.kpis import TOTAL_PROFIT, TOTAL_SALES
from dockline.operators.ordering import with_row_number
from dockline.operators.star import Star
from dockline.session import materialize

CUSTOMER_COLUMNS = ("customer_id", "customer_segment")
HIERARCHY_COLUMNS = ("department_name", "category_name", "product_card_id")


def cost_to_serve(
    star: Star, cost_per_late_line: int = DEFAULT_COSTS.missed_late
) -> DataFrame:
    """Rank all customers by profit net of late-delivery costs, least profitable first."""
    profit = total_or_zero("order_profit_per_order")
    late_lines = f"count_if({IS_LATE})"
    agg_exprs = {
        "orders": "count(DISTINCT order_id)",
        "lines": "count(*)",
        "late_lines": late_lines,
        "total_sales": total_or_zero("sales"),
        "total_profit": profit,
        "profit_after_late_cost": f"CAST({profit} - {cost_per_late_line} * {late_lines} AS decimal(22,2))",
    }
    # Aggregate to one row per customer before joining the dimension to avoid skew.
    totals_df = (
        _canonicalize_customer_keys(star)
        .groupBy("customer_key")
        .agg(*named_columns(**agg_exprs))
    )
    customers_df = totals_df.join(star["dim_customer"], "customer_key").select(
        *CUSTOMER_COLUMNS, *agg_exprs
    )
    return with_row_number(
        customers_df, ["profit_after_late_cost", "customer_id"], "position"
    )


def _canonicalize_customer_keys(star: Star) -> DataFrame:
    """Return the fact table with duplicate customers remapped to their lowest surrogate key."""
    customers_df = star["dim_customer"].select("customer_key", *CUSTOMER_COLUMNS)
    min_keys_df = (
        customers_df.groupBy(*CUSTOMER_COLUMNS)
        .agg(*named_columns(lowest_key="min(customer_key)", keys="count(*)"))
        .filter("keys > 1")
    )
    duplicates_df = join_on(
        customers_df, min_keys_df, CUSTOMER_COLUMNS, "inner", nulls_match=True
    )
    key_mapping_df = materialize(duplicates_df.select("customer_key", "lowest_key"))
    lines_df = join_lookups(
        star["fact_orders"],
        [Lookup(key_mapping_df, ["customer_key"])],
        row_id="order_item_id",
    )
    return lines_df.withColumn("customer_key", F.coalesce("lowest_key", "customer_key"))


def product_hierarchy(star: Star) -> DataFrame:
    """Roll up sales, margin and late rate by product (depth 3), category, department and grand total (depth 0)."""
    products_df = (
        star["fact_orders"]
        .groupBy("product_key")
        .agg(
            *named_columns(
                lines="count(*)",
                late_lines=f"count_if({IS_LATE})",
                sales=TOTAL_SALES,
                profit=TOTAL_PROFIT,
            )
        )
        .join(star["dim_product"], "product_key")
    )
    rollup_df = materialize(
        products_df.rollup(*HIERARCHY_COLUMNS).agg(
            *named_columns(
                depth=f"{len(HIERARCHY_COLUMNS)} - bit_count(grouping_id())",
                lines="sum(lines)",
                total_sales="CAST(sum(sales) AS decimal(22,2))",
                total_profit="CAST(sum(profit) AS decimal(22,2))",
                late_pct=percent("sum(late_lines)", "sum(lines)"),
            )
        )
    )
    # Look up parent totals with a join. A window would be skewed if one category held most of the products.
    parents_df = rollup_df.filter(f"depth < {len(HIERARCHY_COLUMNS)}").select(
        named_columns(
            depth="depth + 1",
            parent_department="department_name",
            parent_category="category_name",
            parent_sales="total_sales",
        )
    )
    children_df = rollup_df.select(
        "*",
        *named_columns(
            parent_department="if(depth > 1, department_name, NULL)",
            parent_category="if(depth > 2, category_name, NULL)",
        ),
    )
    parent_lookup = Lookup(
        parents_df, ["depth", "parent_department", "parent_category"], nulls_match=True
    )
    return join_lookups(
        children_df, [parent_lookup], row_id=comma_separated(HIERARCHY_COLUMNS)
    ).select(
        "depth",
        *HIERARCHY_COLUMNS,
        "lines",
        "total_sales",
        "total_profit",
        *named_columns(
            margin_pct=percent("total_profit", "total_sales"),
            parent_share_pct=percent("total_sales", "parent_sales"),
        ),
        "late_pct",
    )
