"""Refresh a relational warehouse: append a feed to the database in place, then train on the updated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dockline import schemas
from dockline.functions.expressions import named_columns
from dockline.operators import audits, facts, features
from dockline.operators.classifiers import DEFAULT_BOOSTING, Boosting
from dockline.operators.dimensions import DIMENSIONS, Dimension
from dockline.operators.feed import parse_feed_lines
from dockline.operators.joins import combine_single_rows
from dockline.plans.training import METRICS, train_into
from dockline.session import run_concurrently, materialize
from dockline.sources.database import Database
from dockline.sources.releases import current_release

_ADDED_COUNT_COLUMNS = {
    "dim_date": "dates_added",
    "dim_customer": "customers_added",
    "dim_product": "products_added",
    "dim_geography": "places_added",
    "dim_shipping_mode": "modes_added",
    "fact_orders": "lines_added",
}


def append_to_database(database: Database, feed: DataFrame) -> None:
    """Insert the feed's new dimension members, then its new fact rows. Existing rows are never updated.

    Existing keys and line IDs are read from the database, and each table is appended to in one transaction.
    A rerun after a failure therefore skips committed rows and assigns the same keys as an uninterrupted run.
    """
    lines = parse_feed_lines(feed)

    def append_new_members(dimension: Dimension) -> DataFrame:
        key_cols = dict.fromkeys([dimension.key, *dimension.natural_key])
        existing_keys = materialize(
            database.read_table(dimension.table).select(*key_cols)
        )
        new_members = dimension.additions(lines, existing_keys)
        database.append_rows(dimension.table, new_members)
        return existing_keys.unionByName(new_members.select(*key_cols))

    star = {dimension.table: append_new_members(dimension) for dimension in DIMENSIONS}
    star["fact_orders"] = materialize(
        database.read_table("fact_orders").select("order_item_id")
    )
    database.append_rows("fact_orders", facts.build_new_fact_rows(lines, star))


def refresh_database(
    database: Database,
    feed: DataFrame,
    model_dir: str,
    boosting: Boosting = DEFAULT_BOOSTING,
) -> DataFrame:
    """Append the feed and publish a classifier trained on the database. Return a one-row summary of both steps."""
    spark = database.spark
    old_counts = run_concurrently(spark, database.count_rows, schemas.WAREHOUSE_TABLES)
    append_to_database(database, feed)
    # Materialize each table in one scan to limit database load and keep its collation from affecting comparisons.
    star = run_concurrently(
        spark,
        lambda table: materialize(database.read_table(table)),
        schemas.WAREHOUSE_TABLES,
    )

    draft = current_release(spark, model_dir).draft(keep=False)
    model_release = draft.publish(
        **train_into(draft, features.labelled_lines(star), boosting)
    )

    added_counts = [
        star[table].selectExpr(f"count(*) - {old_counts[table]} AS {name}")
        for table, name in _ADDED_COUNT_COLUMNS.items()
    ]
    usable_df = features.usable_lines(star, features.NUMERIC_FEATURES)
    return combine_single_rows(
        [
            *added_counts,
            audits.line_totals(star),
            usable_df.agg(
                *named_columns(
                    usable_rows="count(*)", late_rows="count_if(is_late = 1)"
                )
            ),
            model_release.read(METRICS)
            .filter("is_best")
            .selectExpr("model_name AS best_model", "roc_auc"),
        ]
    )
