"""Parse and validate raw records into typed order lines. Each record is either accepted or rejected with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dockline import schemas
from dockline.functions import csv_text
from dockline.functions.arithmetic import total_or_zero
from dockline.functions.csv_text import DEFAULT_DIALECT, Dialect
from dockline.functions.dates import parse_timestamp
from dockline.functions.expressions import (
    comma_separated,
    named_columns,
    evaluate_once,
    quoted,
)
from dockline.operators.joins import union_all
from dockline.operators.ordering import first_per_key

RECORD_KEY = ("file_id", "record_no")
REJECTION_COLUMNS = ("reason", "column_name", "raw_record")

_RAW_FIELD_SQL = {
    column.name: f"get(texts, {index})"
    for index, column in enumerate(schemas.LINE_COLUMNS)
}
_NUMERIC_COLUMNS = sorted(
    column.name
    for column in schemas.STORED_COLUMNS
    if column.type not in ("string", "timestamp_ntz")
)


def text_columns(records: DataFrame, dialect: Dialect = DEFAULT_DIALECT) -> DataFrame:
    """Return well-formed records from loadable files as string columns with the warehouse's column names."""
    return (
        _split_records(records, dialect)
        .filter("is_loadable AND is_well_formed")
        .select(*RECORD_KEY, *named_columns(**_RAW_FIELD_SQL))
    )


def conform(records: DataFrame, dialect: Dialect = DEFAULT_DIALECT) -> DataFrame:
    """Cast and validate every record, populating ``REJECTION_COLUMNS`` for invalid ones.

    The rejection reason is the first match among ``missing_header``, ``malformed``, ``bad_number``,
    ``too_long`` and ``missing_id``. An unparseable date becomes null and does not reject the record.
    """
    passthrough_cols = [
        name for name in records.columns if name not in ("raw_record", "layout")
    ]
    cast_exprs = {
        column.name: _cast_field(column, dialect) for column in schemas.STORED_COLUMNS
    }
    return (
        _split_records(records, dialect)
        .select(
            "*",
            *named_columns(
                numbers=f"array({comma_separated(_RAW_FIELD_SQL[name] for name in _NUMERIC_COLUMNS)})"
            ),
        )
        .select(
            "*",
            *named_columns(
                **cast_exprs, first_misspelt=csv_text.first_non_numeric_index("numbers")
            ),
        )
        .select("*", *named_columns(verdict=evaluate_once(_first_violation())))
        .select(
            *passthrough_cols,
            *cast_exprs,
            "verdict.*",
            *named_columns(raw_record="if(verdict IS NULL, NULL, raw_record)"),
        )
    )


def filter_valid_records(conformed: DataFrame) -> DataFrame:
    """Return the conformed records that passed validation."""
    return conformed.filter("reason IS NULL").drop("file_name", *REJECTION_COLUMNS)


def rejected(conformed: DataFrame) -> DataFrame:
    """Return the rejected records with their rejection reason, failing column and raw text."""
    return conformed.filter("reason IS NOT NULL").select(
        *RECORD_KEY, *REJECTION_COLUMNS, "file_name"
    )


def reconcile(files_df: DataFrame, conformed: DataFrame) -> DataFrame:
    """Count the rejected, duplicate and loaded records in each file.

    ``conformed`` is read twice, so it should be materialized.
    """
    received_df = conformed.groupBy("file_id").agg(
        *named_columns(
            records="count(*)",
            rejected="count(reason)",
            accepted_sales="sum(if(reason IS NULL, sales, NULL))",
        )
    )
    valid_df = filter_valid_records(conformed).select(
        "order_item_id", *RECORD_KEY, "sales"
    )
    loaded_df = (
        first_per_key(
            valid_df, ["order_item_id"], f"struct({comma_separated(RECORD_KEY)})"
        )
        .groupBy("file_id")
        .agg(*named_columns(loaded="count(*)", loaded_sales="sum(sales)"))
    )
    totals_df = (
        union_all([files_df.select("file_id"), received_df, loaded_df])
        .groupBy("file_id")
        .agg(
            *named_columns(
                **{
                    name: f"coalesce(sum({name}), 0)"
                    for name in ("records", "rejected", "loaded")
                }
            ),
            *named_columns(
                **{
                    name: total_or_zero(name)
                    for name in ("accepted_sales", "loaded_sales")
                }
            ),
        )
    )
    return totals_df.selectExpr(
        "file_id",
        "records",
        "rejected",
        "records - rejected - loaded AS repeated",
        "loaded",
        "loaded_sales",
        "CAST(accepted_sales - loaded_sales AS decimal(22,2)) AS repeated_sales",
    )


def _split_records(records: DataFrame, dialect: Dialect) -> DataFrame:
    """Split records into ``texts`` (fields in ``LINE_COLUMNS`` order) and add ``is_loadable`` and ``is_well_formed``."""
    ordered_fields = "transform(layout.places, place -> get(fields, place))"
    is_null_marker = f"find_in_set(text, {quoted(','.join(dialect.null_markers))}) > 0"
    return records.select(
        "*", *named_columns(fields=evaluate_once(csv_text.split_fields("raw_record")))
    ).select(
        "*",
        *named_columns(
            texts=f"transform({ordered_fields}, text -> if({is_null_marker}, NULL, text))",
            is_loadable="layout.is_loadable",
            is_well_formed="size(fields) <=> layout.field_count",
        ),
    )


def _cast_field(column: schemas.LineColumn, dialect: Dialect) -> str:
    field_expr = _RAW_FIELD_SQL[column.name]
    if column.name in schemas.LINE_DATES:
        return parse_timestamp(field_expr, dialect.date_forms)
    return f"try_cast({field_expr} AS {column.type})"


def _first_violation() -> str:
    """Build SQL for a struct with the reason and column of the first failed validation rule, or null if all pass."""
    rules = [
        ("missing_header", None, "NOT is_loadable"),
        ("malformed", None, "NOT is_well_formed"),
    ]
    for index, name in enumerate(_NUMERIC_COLUMNS):
        # The cast checks the range but accepts padding and exponents, so validate the number format too.
        failed_cast = f"{name} IS NULL AND get(numbers, {index}) IS NOT NULL"
        rules.append(("bad_number", name, f"{failed_cast} OR first_misspelt = {index}"))
    rules += [
        ("too_long", name, f"length({name}) > {max_length}")
        for name, max_length in sorted(schemas.MAX_LENGTHS.items())
    ]
    rules += [
        ("missing_id", name, f"{name} IS NULL") for name in sorted(schemas.LINE_IDS)
    ]

    when_clauses = " ".join(
        f"WHEN {condition} THEN {index}"
        for index, (_, _, condition) in enumerate(rules)
    )
    rejection_structs = comma_separated(
        f"named_struct('reason', '{reason}', 'column_name', {quoted(name) if name else 'NULL'})"
        for reason, name, _ in rules
    )
    return f"get(array({rejection_structs}), CASE {when_clauses} END)"
