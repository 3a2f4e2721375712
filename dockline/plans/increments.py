"""Incremental jobs that apply a batch of the order feed to stored tables.

Each job compares the feed with the stored data and publishes once, at the end. Jobs are therefore
idempotent and safe to rerun after an interruption.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockline.operators import changes, facts, history
from dockline.operators.dimensions import DIMENSIONS, Dimension
from dockline.operators.feed import parse_feed_lines
from dockline.operators.joins import anti_join_table, semi_join_batch, union_all
from dockline.operators.kpis import DEMAND
from dockline.session import checkpointed, run_concurrently, materialize
from dockline.sources.releases import Draft, Release, current_release
from dockline.sources.warehouse import Warehouse, open_warehouse, publish_warehouse

CUSTOMER_CHANGES = "customer_changes"
CUSTOMER_HISTORY = "customer_history"
LINE_CHANGES = "line_changes"
COUNTED_LINES = "counted_lines"

_CUSTOMER_OBSERVATIONS = "customer_sightings"
_MONTH_COLUMNS = ("year", "month_number")


def append_feed(feed: DataFrame, warehouse_dir: str) -> Warehouse:
    """Append the feed's new dimension members, then its new order lines. Existing rows and keys are unchanged."""
    draft = open_warehouse(feed.sparkSession, warehouse_dir).release.draft()
    lines = parse_feed_lines(feed)
    star = _extend_dimensions(draft, lines)
    draft.append("fact_orders", facts.build_new_fact_rows(lines, star))
    return publish_warehouse(draft)


def upsert_customers(feed: DataFrame, warehouse_dir: str) -> Warehouse:
    """Upsert each customer's latest feed attributes into ``dim_customer``, preserving existing surrogate keys.

    The inserted and updated rows are also published separately as the ``customer_changes`` table.
    """
    star = open_warehouse(feed.sparkSession, warehouse_dir)
    draft = star.release.draft()
    draft.write(
        CUSTOMER_CHANGES, changes.detect_customer_changes(feed, star["dim_customer"])
    )
    draft.upsert(
        "dim_customer", draft.read(CUSTOMER_CHANGES).drop("action"), ["customer_key"]
    )
    return publish_warehouse(draft)


def record_customer_history(
    feed: DataFrame, warehouse_dir: str, history_dir: str
) -> Release:
    """Merge a feed into the ``customer_history`` table, which is seeded from the warehouse's customers.

    All observations so far are stored alongside the history, so feeds may overlap or arrive out of order.
    Versions are recomputed only for customers with a new observation.
    """
    spark = feed.sparkSession
    draft = current_release(spark, history_dir).draft()
    observations = history.extract_customer_observations(feed)
    if _CUSTOMER_OBSERVATIONS in draft:
        appended = draft.append(
            _CUSTOMER_OBSERVATIONS,
            anti_join_table(
                observations, draft.read(_CUSTOMER_OBSERVATIONS), "feed_pos"
            ),
        )
        affected = semi_join_batch(
            draft.read(_CUSTOMER_OBSERVATIONS), appended, "customer_id"
        )
    else:
        initial_observations = history.get_initial_observations(
            open_warehouse(spark, warehouse_dir)["dim_customer"]
        )
        affected = draft.append(
            _CUSTOMER_OBSERVATIONS, union_all([observations, initial_observations])
        )
    draft.upsert(
        CUSTOMER_HISTORY, history.build_customer_versions(affected), ["customer_id"]
    )
    return draft.publish()


def merge_corrections(feed: DataFrame, warehouse_dir: str) -> Warehouse:
    """Upsert order lines into ``fact_orders`` with the outcome and amounts from their latest feed row.

    The inserted and updated rows are also published separately as the ``line_changes`` table.
    """
    draft = open_warehouse(feed.sparkSession, warehouse_dir).release.draft()
    lines = parse_feed_lines(feed)
    draft.write(
        LINE_CHANGES,
        changes.detect_line_changes(lines, _extend_dimensions(draft, lines)),
    )
    draft.upsert(
        "fact_orders", draft.read(LINE_CHANGES).drop("action"), ["order_item_id"]
    )
    return publish_warehouse(draft)


def init_demand_snapshot(
    spark: SparkSession, warehouse_dir: str, demand_dir: str
) -> Release:
    """Export monthly demand with one file per month, ready for ``update_demand_snapshot``."""
    star = open_warehouse(spark, warehouse_dir)
    draft = current_release(spark, demand_dir).draft(keep=False)
    draft.write(
        DEMAND.name,
        DEMAND.query(star).selectExpr("*", "0L AS added_lines"),
        files_by=_MONTH_COLUMNS,
    )
    draft.write(COUNTED_LINES, star["fact_orders"].select("order_item_id"))
    return draft.publish()


def update_demand_snapshot(
    feed: DataFrame, warehouse_dir: str, demand_dir: str
) -> Release:
    """Add the feed's uncounted order lines to a demand snapshot, rewriting only the affected months.

    The snapshot tracks which lines it has counted, so this can run before or after ``append_feed``.
    """
    spark = feed.sparkSession
    draft = current_release(spark, demand_dir).draft()
    new_lines = materialize(
        changes.uncounted_lines(parse_feed_lines(feed), draft.read(COUNTED_LINES))
    )
    categories = changes.product_categories(
        feed, open_warehouse(spark, warehouse_dir)["dim_product"]
    )
    new_demand = checkpointed(changes.aggregate_new_demand(new_lines, categories))
    draft.upsert(
        DEMAND.name,
        changes.merge_monthly_demand(draft.read(DEMAND.name), new_demand),
        _MONTH_COLUMNS,
    )
    draft.append(COUNTED_LINES, new_lines.select("order_item_id"))
    return draft.publish()


def _extend_dimensions(draft: Draft, lines: DataFrame) -> Warehouse:
    star = Warehouse(draft)

    def append_new_members(dimension: Dimension) -> None:
        draft.append(dimension.table, dimension.additions(lines, star[dimension.table]))

    run_concurrently(draft.spark, append_new_members, DIMENSIONS)
    return star
