"""Build the fact table from typed order lines and the dimensions they reference."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dockline import schemas
from dockline.functions.dates import day_key
from dockline.functions.expressions import named_columns
from dockline.operators.dimensions import (
    CUSTOMER,
    GEOGRAPHY,
    PRODUCT,
    SHIPPING_MODE,
    prune_dimensions,
)
from dockline.operators.joins import Lookup, join_lookups, anti_join_table
from dockline.operators.ordering import first_per_key_sorted
from dockline.operators.star import Star
from dockline.session import materialize

HAS_LINE_IDS = "order_item_id IS NOT NULL AND order_id IS NOT NULL"

# Maps each foreign key to its dimension and the line columns that hold that dimension's natural key.
SURROGATE_KEYS = {
    "customer_key": (CUSTOMER, CUSTOMER.natural_key),
    "product_key": (PRODUCT, PRODUCT.natural_key),
    "shipping_mode_key": (SHIPPING_MODE, SHIPPING_MODE.natural_key),
    "order_geography_key": (GEOGRAPHY, schemas.ORDER_LOCATION_COLUMNS),
    "customer_geography_key": (GEOGRAPHY, schemas.CUSTOMER_LOCATION_COLUMNS),
}


def with_surrogate_keys(lines: DataFrame, star: Star) -> DataFrame:
    """Add the five ``SURROGATE_KEYS``, leaving a key null when no dimension row matches.

    Geography joins are null-safe. If a dimension has duplicate natural keys, the lowest surrogate
    key is used, so the joins never fan out.
    """
    lookups = []
    for foreign_key, (dimension, join_cols) in SURROGATE_KEYS.items():
        lookup_df = (
            star[dimension.table]
            .groupBy(*dimension.natural_key)
            .agg(*named_columns(lowest=f"min({dimension.key})"))
            .toDF(*join_cols, foreign_key)
        )
        lookups.append(Lookup(lookup_df, join_cols, nulls_match=dimension is GEOGRAPHY))
    # Join geography first: replacing its seven string columns with two keys narrows the rows before any shuffle.
    return join_lookups(lines, lookups[::-1], row_id="feed_pos")


def key_resolution(lines: DataFrame, star: Star) -> DataFrame:
    """Return each line's five surrogate keys and the number that are ``unresolved``."""
    unresolved_expr = " + ".join(f"int({key} IS NULL)" for key in SURROGATE_KEYS)
    return with_surrogate_keys(lines, star).select(
        "feed_pos", *SURROGATE_KEYS, *named_columns(unresolved=unresolved_expr)
    )


def fact_versions(lines: DataFrame, star: Star) -> DataFrame:
    """Convert every line that has both ids to a fact row with its ``feed_pos``, keeping duplicates."""
    date_keys = named_columns(
        order_date_key=day_key("order_date"), shipping_date_key=day_key("shipping_date")
    )
    return (
        with_surrogate_keys(lines.filter(HAS_LINE_IDS), star)
        .select("*", *date_keys)
        .select(*schemas.TABLES["fact_orders"], "feed_pos")
    )


def build_fact(lines: DataFrame, star: Star) -> DataFrame:
    """Build one fact row per order line, keeping its first version.

    Rows are sorted by id, so recent lines are clustered in the same files and later corrections don't rewrite older files.
    """
    versions_df = fact_versions(lines, star)
    return first_per_key_sorted(
        versions_df, "order_item_id", "feed_pos", lines.filter(HAS_LINE_IDS)
    ).drop("feed_pos")


def build_new_fact_rows(lines: DataFrame, star: Star) -> DataFrame:
    """Run ``build_fact`` on lines not yet in the fact table. Existing lines are dropped before any key lookup."""
    new_lines_df = materialize(
        filter_new_lines(lines.filter(HAS_LINE_IDS), star["fact_orders"])
    )
    return build_fact(new_lines_df, prune_dimensions(star, new_lines_df))


def filter_new_lines(lines: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Return the lines whose ``order_item_id`` is not in ``fact_df``."""
    return anti_join_table(lines, fact_df, "order_item_id")
