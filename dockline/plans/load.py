"""Full load that rebuilds the star schema and quarantine table from CSV extracts."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockline.errors import ConstraintError, MissingInputError
from dockline.functions.csv_text import DEFAULT_DIALECT, Dialect
from dockline.operators import audits, conformance, facts
from dockline.operators.dimensions import DIMENSIONS
from dockline.operators.records import stage_records
from dockline.operators.star import Star
from dockline.session import run_concurrently
from dockline.sources.extracts import extracts_fingerprint, read_extract_lines
from dockline.sources.releases import current_release
from dockline.sources.warehouse import Warehouse, publish_warehouse

QUARANTINE = "quarantine"

log = logging.getLogger(__name__)


def load_warehouse(
    spark: SparkSession,
    extracts: str,
    warehouse_dir: str,
    dialect: Dialect = DEFAULT_DIALECT,
) -> Warehouse:
    """Replace the warehouse with the contents of ``extracts``, a CSV file or a folder of CSV files.

    Nothing is published until all tables are written and pass their key constraints, so a missing
    input or a failed run leaves the existing warehouse unchanged.
    """
    input_fingerprint = extracts_fingerprint(spark, extracts)
    raw_lines = read_extract_lines(spark, extracts)
    existing_release = current_release(spark, warehouse_dir)
    if existing_release.number and not raw_lines.inputFiles():
        raise MissingInputError(
            f"No extracts were found: {extracts} is empty. The warehouse was left as it is."
        )
    conformed = stage_records(raw_lines, partial(conformance.conform, dialect=dialect))
    valid_records = conformance.filter_valid_records(conformed)

    draft = existing_release.draft(keep=False)
    builders = {
        dimension.table: partial(dimension.build, valid_records)
        for dimension in DIMENSIONS
    }
    builders[QUARANTINE] = partial(conformance.rejected, conformed)
    run_concurrently(
        spark, lambda table: draft.write(table, builders[table]()), builders
    )
    star = Warehouse(draft)
    draft.write("fact_orders", facts.build_fact(valid_records, star))
    require_valid_keys(star)

    published = publish_warehouse(draft, made_from=input_fingerprint)
    log.info("Loaded %s into release %d of %s", extracts, draft.number, warehouse_dir)
    return published


def count_loaded_rows(star: Warehouse) -> DataFrame:
    """Return the row count of each table written by a load, including the quarantine table."""
    return audits.row_counts({**star, QUARANTINE: star.release.read(QUARANTINE)})


def require_valid_keys(star: Star) -> None:
    """Validate the declared key constraints, raising a ``ConstraintError`` that lists any that are violated."""
    violations = audits.constraint_audit(star).filter("violations > 0").collect()
    if violations:
        details = "; ".join(
            f"{row.constraint_type} {row.table_name}({row.column_name}): {row.violations} rows"
            for row in violations
        )
        raise ConstraintError(
            f"The new tables break their keys and were not published. {details}"
        )
