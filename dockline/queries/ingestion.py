"""Ingestion and validation queries for the archived CSV extracts and the order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockline.operators import conformance, feed, records
from dockline.queries.workspace import prepare_landing_folder
from dockline.session import materialize
from dockline.sources.extracts import read_extract_lines
from dockline.sources.tables import read_table


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each extract file's missing and extra headers, and whether it can be loaded."""
    return records.check_headers(read_table(spark, data_dir, "extract_files"))


def csv_extract_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extract files and return the 44 mapped columns as strings."""
    raw_lines = read_extract_lines(spark, prepare_landing_folder(spark, data_dir))
    return records.stage_records(raw_lines, conformance.text_columns)


def csv_type_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid extract records, cast to the warehouse schema."""
    return conformance.filter_valid_records(
        _conform_archive(read_table(spark, data_dir, "extract_files"))
    )


def csv_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the rejected records with their rejection reason and original text."""
    rejected = conformance.rejected(
        _conform_archive(read_table(spark, data_dir, "extract_files"))
    )
    return materialize(rejected).drop("file_name")


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's record count with its rejected, duplicate and loaded records."""
    archive = read_table(spark, data_dir, "extract_files")
    validation_results = _conform_archive(archive).select(
        *conformance.RECORD_KEY, "reason", "order_item_id", "sales"
    )
    return conformance.reconcile(archive, materialize(validation_results))


def feed_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's order and shipping dates into timestamps and date keys. Malformed values become null."""
    return feed.parse_dates(read_table(spark, data_dir, "order_feed"))


def feed_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed rows that would violate the warehouse's key, column width or date constraints."""
    return feed.check_constraints(read_table(spark, data_dir, "order_feed"))


def feed_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate order lines in the feed, with their first and latest state."""
    return feed.find_duplicate_lines(read_table(spark, data_dir, "order_feed"))


def dimension_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products with conflicting attributes across feed rows."""
    return feed.find_attribute_conflicts(read_table(spark, data_dir, "order_feed"))


def _conform_archive(archive: DataFrame) -> DataFrame:
    return conformance.conform(records.parse_archived_records(archive))
