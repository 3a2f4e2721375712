"""Date parsing and pre-load data quality checks for the order feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline import schemas
from dockline.functions.dates import day_key, parse_timestamp
from dockline.functions.expressions import comma_separated, named_columns
from dockline.operators.joins import Lookup, join_lookups, combine_single_rows
from dockline.operators.ordering import top_per_group
from dockline.session import materialize

ARRIVAL_COLUMNS = ("feed_pos", "received_at")


def parse_feed_lines(feed_df: DataFrame) -> DataFrame:
    """Convert the feed to typed order lines, matching accepted CSV records. Unparseable dates become null."""
    return feed_df.withColumns(
        {name: F.expr(parse_timestamp(name)) for name in schemas.LINE_DATES}
    )


def parse_dates(feed_df: DataFrame) -> DataFrame:
    """Return each feed row's order and shipping timestamps and their date keys."""
    return parse_feed_lines(feed_df).select(
        "feed_pos",
        *named_columns(
            order_ts="order_date",
            shipping_ts="shipping_date",
            order_date_key=day_key("order_date"),
            shipping_date_key=day_key("shipping_date"),
        ),
    )


def check_constraints(feed_df: DataFrame) -> DataFrame:
    """Return the violation count and first violating ``feed_pos`` for each warehouse constraint and column."""
    required_cols = (*schemas.LINE_IDS, "customer_id", "product_card_id")
    invalid_date_exprs = {
        name: f"{name} IS NOT NULL AND {parse_timestamp(name)} IS NULL"
        for name in schemas.LINE_DATES
    }
    rules = [
        *(("not_null", name, f"{name} IS NULL") for name in required_cols),
        *(("date", name, condition) for name, condition in invalid_date_exprs.items()),
        *(
            ("width", name, f"length({name}) > {max_length}")
            for name, max_length in schemas.MAX_LENGTHS.items()
        ),
    ]
    violations_df = feed_df.select(
        named_columns(
            **{
                f"{rule}_{name}": f"if({condition}, feed_pos, NULL)"
                for rule, name, condition in rules
            }
        )
    )
    result_structs = comma_separated(
        f"struct('{rule}' AS rule, '{name}' AS column_name, "
        f"count({rule}_{name}) AS violations, min({rule}_{name}) AS first_feed_pos)"
        for rule, name, _ in rules
    )
    row_checks_df = violations_df.agg(
        *named_columns(findings=f"array({result_structs})")
    ).selectExpr("inline(findings)")
    return row_checks_df.unionByName(_check_unique_ids(feed_df))


def _check_unique_ids(feed_df: DataFrame) -> DataFrame:
    ids_df = feed_df.filter("order_item_id IS NOT NULL").select(
        "order_item_id", "feed_pos"
    )
    duplicate_stats_df = top_per_group(ids_df, ["order_item_id"], ["feed_pos"], 2).agg(
        *named_columns(
            distinct_ids="count_if(position = 1)",
            first_repeat="min(feed_pos) FILTER (WHERE position = 2)",
        )
    )
    return combine_single_rows(
        [ids_df.agg(*named_columns(all_ids="count(*)")), duplicate_stats_df]
    ).select(
        named_columns(
            rule="'unique'",
            column_name="'order_item_id'",
            violations="all_ids - distinct_ids",
            first_feed_pos="first_repeat",
        )
    )


def find_duplicate_lines(feed_df: DataFrame) -> DataFrame:
    """Report duplicated order lines and the changes lost by keeping only their first row."""
    content_cols = [name for name in feed_df.columns if name not in ARRIVAL_COLUMNS]
    # Compare versions by a 128-bit digest instead of all 44 columns to keep the shuffled rows
    # narrow. The hash skips nulls, so a null indicator for each column is hashed as well.
    hash_inputs = comma_separated(
        [*content_cols, *(f"{name} IS NULL" for name in content_cols)]
    )
    digest_exprs = {
        f"digest_{half}": f"xxhash64({half}, {hash_inputs})" for half in (1, 2)
    }
    row_struct = "struct(feed_pos, delivery_status, sales)"
    return (
        feed_df.filter("order_item_id IS NOT NULL")
        .groupBy("order_item_id", *named_columns(**digest_exprs))
        .agg(
            *named_columns(
                row_count="count(*)",
                kept=f"min({row_struct})",
                latest=f"max({row_struct})",
            )
        )
        .groupBy("order_item_id")
        .agg(
            *named_columns(
                row_count="sum(row_count)",
                version_count="count(*)",
                kept="min(kept)",
                latest="max(latest)",
            )
        )
        .filter("row_count > 1")
        .select(
            "order_item_id",
            "row_count",
            "version_count",
            *named_columns(
                first_feed_pos="kept.feed_pos",
                last_feed_pos="latest.feed_pos",
                kept_status="kept.delivery_status",
                latest_status="latest.delivery_status",
                sales_change="CAST(latest.sales - kept.sales AS decimal(22,2))",
            ),
        )
    )


def find_attribute_conflicts(feed_df: DataFrame) -> DataFrame:
    """Report customer and product attributes where a later row conflicts with the first row, whose value is kept."""
    member_key = ("dimension", "natural_id")
    customers_df = _get_attribute_versions(
        feed_df, "customer", "customer_id", schemas.CUSTOMER_ATTRIBUTES
    )
    products_df = _get_attribute_versions(
        feed_df, "product", "product_card_id", schemas.PRODUCT_ATTRIBUTES
    )
    versions_df = materialize(customers_df.unionByName(products_df))
    conflicting_df = (
        versions_df.groupBy(*member_key)
        .agg(
            *named_columns(
                kept="min_by(attributes, feed_pos)", version_count="count(*)"
            )
        )
        .filter("version_count > 1")
    )
    return (
        join_lookups(
            versions_df,
            [Lookup(conflicting_df, member_key, "inner")],
            row_id="feed_pos",
        )
        .selectExpr("*", "explode(attributes) AS (attribute, value)")
        .filter("value IS DISTINCT FROM kept[attribute]")
        .groupBy(*member_key, "attribute")
        .agg(
            *named_columns(
                value_count="1 + count(DISTINCT struct(value))",
                overruled_rows="sum(row_count)",
                first_conflict_pos="min(feed_pos)",
            )
        )
    )


def _get_attribute_versions(
    feed_df: DataFrame, dimension: str, natural_id: str, attributes: Sequence[str]
) -> DataFrame:
    """Return each dimension member's distinct attribute sets as string maps, with row count and first ``feed_pos``."""
    map_entries = comma_separated(f"'{name}', string({name})" for name in attributes)
    return (
        feed_df.filter(f"{natural_id} IS NOT NULL")
        .groupBy(natural_id, *attributes)
        .agg(*named_columns(row_count="count(*)", feed_pos="min(feed_pos)"))
        .select(
            *named_columns(
                dimension=f"'{dimension}'",
                natural_id=natural_id,
                attributes=f"map({map_entries})",
            ),
            "row_count",
            "feed_pos",
        )
    )
