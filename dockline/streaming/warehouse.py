"""Incrementally update the star schema from the streaming order feed.

The row with the lowest feed position takes precedence, even if it arrives last. Each stored row
therefore tracks its source feed position in columns outside the declared schema. A late-arriving
row with a lower position updates a dimension member's attributes but never its surrogate key.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dockline import schemas
from dockline.operators import dimensions, facts
from dockline.operators.dimensions import DATE, GEOGRAPHY, Dimension
from dockline.operators.feed import parse_feed_lines
from dockline.operators.joins import join_on, semi_join_batch, union_all
from dockline.operators.ordering import first_per_key
from dockline.operators.star import Star, fact_with_attributes
from dockline.session import run_concurrently, materialize
from dockline.sources.catalog import follow_release
from dockline.sources.releases import Draft
from dockline.sources.warehouse import Warehouse
from dockline.streaming.batches import publish_batches


def maintain_warehouse(
    feed_df: DataFrame, warehouse_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of ``feed_df`` into the six warehouse tables and publish them atomically."""
    return publish_batches(
        parse_feed_lines(feed_df),
        warehouse_dir,
        merge_batch,
        trigger_interval,
        tidy={"fact_orders": lambda fact_df: fact_df.orderBy("order_item_id")},
        announce=partial(follow_release, feed_df.sparkSession),
    )


def denormalize_fact(star: Star) -> DataFrame:
    """Return fact rows with the feed's natural keys and names in place of surrogate keys."""
    attribute_cols = (
        "customer_id",
        "customer_segment",
        "product_card_id",
        "category_name",
        "shipping_mode_name",
    )
    return fact_with_attributes(
        star, "order_day", *attribute_cols, "origin_city", "market", how="left"
    ).selectExpr(
        *schemas.LINE_IDS,
        "order_day",
        *attribute_cols,
        "origin_city AS order_city",
        "market",
        "delivery_status",
        "sales",
    )


def merge_batch(batch: DataFrame, draft: Draft) -> None:
    """Merge one batch of typed order lines into the dimension tables, then into the fact table."""
    lines_df = materialize(batch)

    def merge_dimension(dimension: Dimension) -> None:
        if dimension is DATE:
            _merge_dates(lines_df, draft)
        elif dimension is GEOGRAPHY:
            _merge_locations(lines_df, draft)
        else:
            changed_df = _get_changed_members(
                dimension, dimension.members(lines_df), draft
            )
            draft.upsert(dimension.table, changed_df, [dimension.key])

    run_concurrently(draft.spark, merge_dimension, dimensions.DIMENSIONS)
    _merge_lines(lines_df, draft)


def _merge_dates(lines_df: DataFrame, draft: Draft) -> None:
    new_dates_df = (
        DATE.additions(lines_df, draft.read(DATE.table))
        if DATE.table in draft
        else DATE.build(lines_df)
    )
    draft.append(DATE.table, new_dates_df)


def _get_changed_members(
    dimension: Dimension, members_df: DataFrame, draft: Draft
) -> DataFrame:
    """Return the dimension members to upsert.

    New members get new surrogate keys. Existing members with an earlier ``first_seen`` keep their keys.
    """
    if dimension.table not in draft:
        return dimension.keyed(members_df)
    existing_df = draft.read(dimension.table)
    members_df = materialize(members_df)
    matched_df = dimension.named_by(existing_df, members_df).selectExpr(
        *dimension.natural_key, dimension.key, "first_seen AS stored_since"
    )
    changed_df = materialize(
        join_on(members_df, matched_df, dimension.natural_key, "left", nulls_match=True)
        .filter("stored_since IS NULL OR first_seen < stored_since")
        .drop("stored_since")
    )
    inserts_df = dimension.keyed(
        changed_df.filter(f"{dimension.key} IS NULL").drop(dimension.key), existing_df
    )
    return changed_df.filter(f"{dimension.key} IS NOT NULL").unionByName(inserts_df)


def _merge_locations(lines_df: DataFrame, draft: Draft) -> None:
    """Merge places and coordinates, then rebuild the geography dimension.

    A full rebuild is needed because a row can supply coordinates for places it doesn't reference.
    """
    draft.upsert(
        "places",
        _get_changed_members(GEOGRAPHY, dimensions.extract_places(lines_df), draft),
        [GEOGRAPHY.key],
    )
    coordinate_dfs = [
        dimensions.extract_coordinates(lines_df),
        *([draft.read("coordinates")] if "coordinates" in draft else []),
    ]
    draft.write(
        "coordinates",
        first_per_key(union_all(coordinate_dfs), dimensions.CITY_KEY, "located_at"),
    )
    draft.write(
        GEOGRAPHY.table,
        dimensions.with_coordinates(draft.read("places"), draft.read("coordinates")),
    )


def _merge_lines(lines_df: DataFrame, draft: Draft) -> None:
    star = dimensions.prune_dimensions(Warehouse(draft), lines_df)
    earliest_df = first_per_key(
        facts.fact_versions(lines_df, star), ["order_item_id"], "feed_pos"
    )
    if "fact_orders" in draft:
        existing_df = semi_join_batch(
            draft.read("fact_orders"), lines_df, "order_item_id"
        )
        earliest_df = (
            earliest_df.join(
                existing_df.selectExpr("order_item_id", "feed_pos AS stored_since"),
                "order_item_id",
                "left",
            )
            .filter("stored_since IS NULL OR feed_pos < stored_since")
            .drop("stored_since")
        )
    draft.upsert("fact_orders", earliest_df.orderBy("order_item_id"), ["order_item_id"])
