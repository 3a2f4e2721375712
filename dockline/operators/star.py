"""Star schema helpers for joining dimension attributes to the fact table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from dockline import schemas
from dockline.functions.expressions import named_columns
from dockline.operators.joins import Lookup, join_lookups

Star = Mapping[str, DataFrame]
"""The warehouse tables by name."""

# Maps each foreign key to the attributes available through it and their source columns in the dimension.
# Dimensions that may be too large to broadcast come first, so they are joined while the fact rows are narrowest.
ATTRIBUTES = {
    "customer_key": {
        "customer_id": "customer_id",
        "customer_segment": "customer_segment",
    },
    "product_key": {
        "product_card_id": "product_card_id",
        "product_name": "product_name",
        "category_name": "category_name",
        "department_name": "department_name",
    },
    "order_date_key": {
        "order_day": "full_date",
        "year": "year",
        "quarter": "quarter",
        "month_number": "month_number",
        "month_name": "month_name",
        "day_of_week": "day_of_week",
    },
    "shipping_date_key": {"shipping_day": "full_date"},
    "order_geography_key": {
        "origin_city": "city",
        "origin_country": "country",
        "origin_market": "market",
        "market": "market",
    },
    "customer_geography_key": {
        "destination_city": "city",
        "destination_country": "country",
        "destination_market": "market",
    },
    "shipping_mode_key": {"shipping_mode_name": "shipping_mode_name"},
}


def with_attributes(
    df: DataFrame,
    star: Star,
    *attributes: str,
    how: str = "inner",
    row_id: str = "order_item_id",
) -> DataFrame:
    """Add the requested ``ATTRIBUTES`` to ``df`` by foreign key, joining only the required dimensions.

    With ``how="inner"``, a row is dropped if any of those dimensions has no match; with
    ``how="left"``, it is kept and the unmatched attributes are null.
    """
    if unknown := set(attributes).difference(*ATTRIBUTES.values()):
        raise ValueError(f"No dimension offers {sorted(unknown)}.")
    lookups = []
    for foreign_key, available in ATTRIBUTES.items():
        if requested := {
            name: column for name, column in available.items() if name in attributes
        }:
            table = schemas.FOREIGN_KEYS[foreign_key]
            dimension = star[table].select(
                named_columns(**{foreign_key: schemas.primary_key(table)}, **requested)
            )
            lookups.append(Lookup(dimension, [foreign_key], how))
    return join_lookups(df, lookups, row_id)


def fact_with_attributes(star: Star, *attributes: str, how: str = "inner") -> DataFrame:
    """Return the fact table joined with the requested ``ATTRIBUTES``."""
    return with_attributes(star["fact_orders"], star, *attributes, how=how)
