"""Allowed values for five categorical fields of a what-if order."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.functions.expressions import named_columns
from dockline.operators.joins import union_all
from dockline.operators.ordering import with_rank
from dockline.operators.star import Star

# Sort alphabetically, ignoring case, accents and trailing spaces.
DISPLAY_COLLATION = "UNICODE_CI_AI_RTRIM"


class Domain(NamedTuple):
    """A value list's name, its source table and column, and the feature it constrains."""

    name: str
    table: str
    column: str
    feature: str


DOMAINS = (
    Domain(
        "shipping_modes",
        "dim_shipping_mode",
        "shipping_mode_name",
        "shipping_mode_name",
    ),
    Domain("segments", "dim_customer", "customer_segment", "customer_segment"),
    Domain("categories", "dim_product", "category_name", "category_name"),
    Domain("markets", "dim_geography", "market", "origin_market"),
    Domain("payment_types", "fact_orders", "payment_type", "payment_type"),
)
ARRAYS_SCHEMA = ", ".join(f"{domain.name} array<string>" for domain in DOMAINS)


def value_lists(star: Star) -> DataFrame:
    """Return one row per ``domain`` and distinct ``value``, with its ``position`` in alphabetical order."""
    values = union_all(
        star[domain.table].select(
            named_columns(domain=f"'{domain.name}'", value=domain.column)
        )
        for domain in DOMAINS
    )
    distinct_values = values.filter("value IS NOT NULL").distinct()
    sort_keys = [F.collate("value", DISPLAY_COLLATION), "value"]
    return with_rank(distinct_values, sort_keys, within=["domain"]).select(
        "domain", "value", "position"
    )


def to_arrays(values_df: DataFrame) -> DataFrame:
    """Pivot the value lists into one row of five sorted string arrays, the format used by form drop-downs."""
    array_template = "sort_array(collect_list(struct(position, value)) FILTER (WHERE domain = '{}')).value"
    return values_df.agg(
        *named_columns(
            **{domain.name: array_template.format(domain.name) for domain in DOMAINS}
        )
    )


def from_arrays(arrays_df: DataFrame) -> DataFrame:
    """Explode the arrays into one row per domain and value. This is the inverse of ``to_arrays``."""
    return (
        arrays_df.unpivot([], [domain.name for domain in DOMAINS], "domain", "entries")
        .selectExpr("domain", "posexplode(entries) AS (place, value)")
        .selectExpr("domain", "value", "place + 1 AS position")
    )
