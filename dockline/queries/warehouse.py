"""Queries that build, incrementally load and audit the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockline import schemas
from dockline.operators import audits, changes, dimensions, facts
from dockline.operators.feed import parse_feed_lines
from dockline.plans import increments, load
from dockline.queries.workspace import prepare_landing_folder, create_warehouse_copy
from dockline.session import run_concurrently, create_scratch_folder
from dockline.sources.tables import read_table
from dockline.sources.warehouse import open_warehouse


def warehouse_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extracts into a new warehouse and return the row count of each written table."""
    return load.count_loaded_rows(
        load.load_warehouse(
            spark, prepare_landing_folder(spark, data_dir), create_scratch_folder(spark)
        )
    )


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the feed."""
    return dimensions.DATE.build(_read_feed_lines(spark, data_dir))


def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the feed."""
    return dimensions.CUSTOMER.build(_read_feed_lines(spark, data_dir))


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the feed."""
    return dimensions.PRODUCT.build(_read_feed_lines(spark, data_dir))


def build_dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension from the feed's order and customer locations."""
    return dimensions.GEOGRAPHY.build(_read_feed_lines(spark, data_dir))


def geography_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates for each order city and country, with the feed row they came from."""
    return dimensions.extract_coordinates(_read_feed(spark, data_dir))


def build_dim_shipping_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shipping mode dimension from the feed."""
    return dimensions.SHIPPING_MODE.build(_read_feed_lines(spark, data_dir))


def build_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the feed, resolving keys against dimensions built from the same feed."""
    lines_df = _read_feed_lines(spark, data_dir)
    dim_dfs = run_concurrently(
        spark, lambda dimension: dimension.build(lines_df), dimensions.SURROGATE_KEYED
    )
    return facts.build_fact(
        lines_df, {dimension.table: df for dimension, df in dim_dfs.items()}
    )


def feed_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each feed row's dimension keys in the existing warehouse, showing unmatched members."""
    return facts.key_resolution(
        _read_feed(spark, data_dir), open_warehouse(spark, data_dir)
    )


def warehouse_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to a copy of the warehouse and report how each table grew."""
    updated_warehouse = increments.append_feed(
        _read_feed(spark, data_dir), create_warehouse_copy(spark, data_dir)
    )
    return audits.growth(open_warehouse(spark, data_dir), updated_warehouse)


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a copy of the customer dimension and return each row with its merge action."""
    warehouse = increments.upsert_customers(
        _read_feed(spark, data_dir), create_warehouse_copy(spark, data_dir)
    )
    changes_df = warehouse.release.read(increments.CUSTOMER_CHANGES)
    return changes.with_actions(warehouse["dim_customer"], changes_df, "customer_key")


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each customer's segment and address, with its validity period (SCD Type 2)."""
    history = increments.record_customer_history(
        _read_feed(spark, data_dir), data_dir, create_scratch_folder(spark)
    )
    return history.read(increments.CUSTOMER_HISTORY)


def fact_correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's corrections into a copy of the fact table and return each row with its merge action."""
    warehouse = increments.merge_corrections(
        _read_feed(spark, data_dir), create_warehouse_copy(spark, data_dir)
    )
    changes_df = warehouse.release.read(increments.LINE_CHANGES)
    return changes.with_actions(
        warehouse["fact_orders"].drop(*schemas.FOREIGN_KEYS),
        changes_df,
        "order_item_id",
    )


def warehouse_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the existing warehouse's six tables."""
    return audits.row_counts(open_warehouse(spark, data_dir))


def warehouse_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of every declared primary key, unique, not-null and foreign key constraint."""
    return audits.constraint_audit(open_warehouse(spark, data_dir))


def status_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inconsistencies between status, day counts, dates and the source's late delivery flag."""
    return audits.status_conflicts(open_warehouse(spark, data_dir))


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_feed")


def _read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_feed_lines(_read_feed(spark, data_dir))
