"""Builders for small test tables and extracts. Columns omitted from a row default to null."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from dockline import schemas

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "smallint": pa.int16(),
    "tinyint": pa.int8(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def build_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the declared schema of ``table``."""
    rows = list(rows)
    columns = {}
    for name, dtype in schemas.TABLES[table].items():
        values = [row.get(name) for row in rows]
        if dtype.startswith("decimal"):
            decimals = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            columns[name] = pa.array(
                decimals, pa.decimal128(*map(int, re.findall(r"\d+", dtype)))
            )
        else:
            columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def build_dataframe(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from ``rows`` using the declared schema of ``table``."""
    return spark.createDataFrame(build_arrow_table(table, rows))


def build_order_feed(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build an order feed from ``rows``, with ``feed_pos`` defaulting to each row's 1-based position."""
    return build_dataframe(
        spark,
        "order_feed",
        ({"feed_pos": position, **row} for position, row in enumerate(rows, 1)),
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in schemas.TABLES:
        pq.write_table(
            build_arrow_table(table, tables.get(table, [])),
            folder / f"{table}.parquet",
            row_group_size=200,
        )
    return str(folder)


def build_csv_extract(
    records: Iterable[dict],
    columns: Sequence[schemas.LineColumn] = schemas.LINE_COLUMNS,
    end: str = "\n",
) -> bytes:
    """Serialize ``records`` as a Latin-1 encoded CSV extract with the given ``columns``."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=end)
    writer.writerow(column.header for column in columns)
    writer.writerows(
        [record.get(column.name) for column in columns] for record in records
    )
    return buffer.getvalue().encode("latin-1")


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
