"""Customer history (SCD Type 2): every version of each customer, with its validity interval.

One customer may account for a third of the feed, so no step puts a customer's rows into a single task. Instead, rows
are numbered globally and self-joined on that number to find the previous or next row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dockline.functions.expressions import comma_separated, named_columns
from dockline.operators.joins import Lookup, join_lookups
from dockline.operators.ordering import first_per_key, with_row_number
from dockline.schemas import CUSTOMER_ATTRIBUTES

_STATE_COLUMNS = ("customer_id", *CUSTOMER_ATTRIBUTES)


def extract_customer_observations(feed_df: DataFrame) -> DataFrame:
    """Select the customer attributes, feed position and arrival time of each feed row with a customer id."""
    return feed_df.filter("customer_id IS NOT NULL").select(
        "feed_pos", "received_at", *_STATE_COLUMNS
    )


def get_initial_observations(customers_df: DataFrame) -> DataFrame:
    """Return stored customers as observations that precede the feed, keeping the lowest key among duplicates."""
    return first_per_key(customers_df, ["customer_id"], "customer_key").select(
        *_STATE_COLUMNS
    )


def build_customer_versions(observations_df: DataFrame) -> DataFrame:
    """Collapse a customer's consecutive identical observations into versions, in ``feed_pos`` order (stored row first)."""
    numbered_df = with_row_number(
        observations_df, ["customer_id", "feed_pos"], "row_no"
    )
    state_expr = f"struct({comma_separated(_STATE_COLUMNS)})"
    previous_df = numbered_df.select(
        *named_columns(row_no="row_no + 1", previous=state_expr)
    )
    changes_df = (
        numbered_df.join(previous_df, "row_no", "left")
        .filter(f"NOT {state_expr} <=> previous")
        .drop("previous")
    )

    starts_df = with_row_number(changes_df, ["row_no"], "start_no")
    next_df = starts_df.select(
        *named_columns(
            start_no="start_no - 1",
            next="struct(customer_id, row_no, feed_pos, received_at)",
        )
    )
    offsets_df = starts_df.groupBy("customer_id").agg(
        *named_columns(first_start_no="min(start_no)")
    )
    joined_df = join_lookups(
        starts_df, [Lookup(offsets_df, ["customer_id"])], row_id="start_no"
    ).join(next_df, "start_no", "left")
    is_current = "NOT next.customer_id <=> customer_id"
    return joined_df.select(
        "customer_id",
        *named_columns(version="start_no - first_start_no + 1"),
        *CUSTOMER_ATTRIBUTES,
        *named_columns(
            valid_from_pos="feed_pos",
            valid_to_pos=f"if({is_current}, NULL, next.feed_pos)",
            valid_from="received_at",
            valid_to=f"if({is_current}, NULL, next.received_at)",
            is_current=is_current,
            feed_rows=f"coalesce(next.row_no, {numbered_df.count() + 1}L) - row_no - int(feed_pos IS NULL)",
        ),
    )
