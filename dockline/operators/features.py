"""The classifier's label and its fifteen features, all of which are known at order time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dockline.functions.arithmetic import percent
from dockline.functions.dates import iso_weekday
from dockline.functions.delivery import IS_DELIVERED, IS_INTERNATIONAL, IS_LATE, flag
from dockline.functions.expressions import named_columns
from dockline.operators.facts import filter_new_lines
from dockline.operators.ordering import first_per_key
from dockline.operators.star import Star, with_attributes

CATEGORICAL_FEATURES = (
    "shipping_mode_name",
    "customer_segment",
    "category_name",
    "origin_market",
    "payment_type",
)
NUMERIC_FEATURES = (
    "days_for_shipping_scheduled",
    "order_item_quantity",
    "sales",
    "order_profit_per_order",
    "order_item_discount_rate",
    "order_item_discount",
    "order_day_of_week",
    "order_month",
    "order_quarter",
    "is_international",
)
FEATURES = (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
UNKNOWN = "UNKNOWN"

# Null numeric features aren't imputed: such rows are excluded from training and scoring.
IS_USABLE = "(" + " AND ".join(f"{name} IS NOT NULL" for name in NUMERIC_FEATURES) + ")"

# Maps each column that is not in the fact table to its expression and the dimension attributes it requires.
_DIMENSION_FEATURES = {
    "shipping_mode_name": ("shipping_mode_name", ["shipping_mode_name"]),
    "customer_segment": ("customer_segment", ["customer_segment"]),
    "category_name": ("category_name", ["category_name"]),
    "origin_market": ("origin_market", ["origin_market"]),
    "destination_market": ("destination_market", ["destination_market"]),
    "order_day_of_week": ("day_of_week", ["day_of_week"]),
    "order_month": ("month_number", ["month_number"]),
    "order_quarter": ("quarter", ["quarter"]),
    "order_day": ("order_day", ["order_day"]),
    "order_year": ("year(order_day)", ["order_day"]),
    "is_international": (
        flag(IS_INTERNATIONAL),
        ["origin_market", "destination_market"],
    ),
}


def labelled_lines(star: Star, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Return delivered lines with ``columns`` and the ``is_late`` label, joining only the required dimensions."""
    sources = {name: _DIMENSION_FEATURES.get(name, (name, [])) for name in columns}
    attributes = [
        attribute for _, required in sources.values() for attribute in required
    ]
    lines_df = with_attributes(
        star["fact_orders"].filter(IS_DELIVERED), star, *attributes, how="left"
    )
    column_exprs = {name: expression for name, (expression, _) in sources.items()}
    return fill_unknown(
        lines_df.select(
            "order_item_id", *named_columns(**column_exprs, is_late=flag(IS_LATE))
        )
    )


def usable_lines(star: Star, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Return the ``labelled_lines`` with no null numeric features."""
    return labelled_lines(star, columns).dropna(
        subset=[name for name in columns if name in NUMERIC_FEATURES]
    )


def fill_unknown(df: DataFrame) -> DataFrame:
    """Fill null categorical features with ``UNKNOWN`` so they form a separate category."""
    return df.fillna(
        UNKNOWN, [name for name in df.columns if name in CATEGORICAL_FEATURES]
    )


def class_balance(labelled_df: DataFrame) -> DataFrame:
    """Return the line count, percentage share and balanced class weight for each class."""
    total_expr = "sum(lines) OVER ()"
    return (
        labelled_df.groupBy("is_late")
        .agg(*named_columns(lines="count(*)"))
        .select(
            "*",
            *named_columns(
                share_pct=percent("lines", total_expr),
                class_weight=f"{total_expr} / (2 * lines)",
            ),
        )
    )


def international_share(labelled_df: DataFrame) -> DataFrame:
    """Return one row with the share of lines whose origin and destination markets differ."""
    international_count = "count_if(is_international = 1)"
    return labelled_df.agg(
        *named_columns(
            lines="count(*)",
            international_lines=international_count,
            international_pct=f"try_divide(100 * {international_count}, count(*))",
        )
    )


def new_order_features(lines_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Compute features for each typed feed line not in ``fact_df``, using only its first feed row.

    A feed row has a single market, so ``is_international`` is always 0.
    """
    derived_exprs = {
        "origin_market": "market",
        "order_day_of_week": iso_weekday("order_date"),
        "order_month": "smallint(month(order_date))",
        "order_quarter": "smallint(quarter(order_date))",
        "is_international": "0",
    }
    versions_df = lines_df.filter("order_item_id IS NOT NULL").select(
        "order_item_id",
        "feed_pos",
        *named_columns(**{name: derived_exprs.get(name, name) for name in FEATURES}),
    )
    return fill_unknown(
        first_per_key(
            filter_new_lines(versions_df, fact_df), ["order_item_id"], "feed_pos"
        ).drop("feed_pos")
    )
