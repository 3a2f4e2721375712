"""Split delivered files into numbered records, each with the column layout from its file's header.

A record has ``file_id``, ``file_name``, ``record_no`` (1-based, excluding the header), ``raw_record``
and ``layout``.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline import schemas
from dockline.functions import csv_text
from dockline.functions.expressions import named_columns, quoted
from dockline.operators.joins import Lookup, join_lookups
from dockline.operators.ordering import with_running_totals
from dockline.session import materialize, session_settings

RECORDS_PER_CHUNK = 2000

_SPLIT_KEY = ("file_path", "split_start")
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_UTF8_BOM = codecs.BOM_UTF8.decode("latin-1")
_COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"


def check_headers(archive_df: DataFrame) -> DataFrame:
    """Return each archived file's record count, missing required headers and extra headers."""
    headers_df = (
        _split_archived_lines(archive_df)
        .selectExpr(
            "file_id",
            "file_name",
            "greatest(size(lines) - 1L, 0L) AS record_count",
            "get(lines, 0) AS header",
        )
        .select("*", *named_columns(names=csv_text.header_names("header")))
    )
    missing = f"array_except({csv_text.REQUIRED_HEADERS}, names)"
    extra = f"array_except(names, {csv_text.KNOWN_HEADERS})"
    return headers_df.select(
        "file_id",
        "file_name",
        "record_count",
        *named_columns(
            missing_headers=f"array_join(sort_array({missing}), '|')",
            extra_headers=f"array_join(sort_array({extra}), '|')",
            is_loadable=f"size({missing}) = 0",
        ),
    )


def parse_archived_records(archive_df: DataFrame) -> DataFrame:
    """Split the files in an ``extract_files`` table into records.

    Files are chunked and repartitioned so that a large file is not parsed by a single task.
    """
    chunks_df = (
        _split_archived_lines(archive_df)
        .select(
            "*",
            *named_columns(
                skipped=f"explode(sequence(0, greatest(size(lines) - 2, 0), {RECORDS_PER_CHUNK}))"
            ),
        )
        .select(
            "file_id",
            "file_name",
            "skipped",
            *named_columns(
                header="get(lines, 0)",
                chunk=f"slice(lines, skipped + 2, {RECORDS_PER_CHUNK})",
            ),
        )
        .repartition("file_id", "skipped")
    )
    return (
        _with_layout(chunks_df)
        .selectExpr("*", "posexplode(chunk) AS (place, raw_record)")
        .selectExpr(
            "file_id",
            "file_name",
            "skipped + place + 1L AS record_no",
            "raw_record",
            "layout",
        )
    )


def stage_records(
    lines_df: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build records from the output of ``read_extract_lines``, apply ``parse`` and materialize the result.

    Records also get ``feed_pos``, their position across all files. The first scan counts the lines in each split
    and finds the headers. The second numbers the lines within each split, so no text is sorted or shuffled.
    """
    spark = lines_df.sparkSession
    numbered_df = lines_df.withColumn(
        "line_id", F.expr("if(line = '', NULL, monotonically_increasing_id())")
    )
    # Pin the split boundaries. By default they depend on the core count, which may change between the scans.
    split_conf = {
        _MIN_PARTITIONS_CONF: spark.conf.get(_MIN_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism
    }
    with session_settings(spark, split_conf):
        split_lookup = Lookup(
            materialize(_build_split_index(numbered_df)), _SPLIT_KEY, "inner"
        )
        records_df = join_lookups(
            numbered_df.filter("line_id IS NOT NULL"), [split_lookup], row_id="line_id"
        ).select(
            "file_id",
            "file_name",
            *named_columns(
                record_no="lines_before_in_file + (line_id - first_line_id)",
                feed_pos="lines_before + (line_id - first_line_id)",
                raw_record="line",
            ),
            "layout",
        )
        return materialize(parse(records_df.filter("record_no > 0")))


def _build_split_index(lines_df: DataFrame) -> DataFrame:
    """Return the file ID, layout and line offsets of each non-empty split."""
    # A usable header must contain a required column name, so other lines don't need to be compared.
    header_candidate = (
        f"if(contains(line, {quoted(schemas.STORED_COLUMNS[0].header)}), line, NULL)"
    )
    partial_aggs = named_columns(
        line_count="count(line_id)",
        line_id="min(line_id)",
        bytes="sum(line_bytes)",
        first_row="min(row_id)",
        first_filled_row="min(if(line = '', NULL, row_id))",
    )
    final_aggs = named_columns(
        line_count="sum(line_count)",
        first_line_id="min(line_id)",
        header="min_by(header, line_id)",
        bytes="sum(bytes)",
        starts_filled="min(first_row) <=> min(first_filled_row)",
    )
    splits_df = (
        lines_df.select(
            "*",
            *named_columns(
                row_id="monotonically_increasing_id()", header=header_candidate
            ),
        )
        .groupBy(*_SPLIT_KEY, "file_size", "header")
        .agg(*partial_aggs)
        .groupBy(*_SPLIT_KEY, "file_size")
        .agg(*final_aggs)
        .select("*", *named_columns(file_name="substring_index(file_path, '/', -1)"))
        .select(
            "*",
            *named_columns(
                delivery="try_cast(regexp_extract(file_name, '^file_id=(-?[0-9]+)') AS bigint)"
            ),
        )
    )
    order_by = [F.asc_nulls_last("delivery"), *_SPLIT_KEY]
    offsets_df = with_running_totals(
        _with_header_and_line_offset(splits_df), order_by, lines_so_far="line_count"
    ).select(
        *_SPLIT_KEY,
        "file_name",
        "first_line_id",
        "lines_before_in_file",
        "header",
        *named_columns(
            file_id="coalesce(delivery, xxhash64(file_path))",
            lines_before="lines_so_far - line_count",
        ),
    )
    return _with_layout(offsets_df)


def _with_header_and_line_offset(splits_df: DataFrame) -> DataFrame:
    """Add the file's ``header`` and the ``lines_before_in_file`` offset to each non-empty split.

    The text source silently strips a leading UTF-8 byte-order mark (BOM), but in Latin-1 those bytes are text.
    A stripped BOM is detected from the difference between the file size and the total line bytes (one byte less
    if there is no trailing newline). It is then prepended to the header or, if it was alone on its line, becomes
    the header.
    """
    file_window = "OVER (PARTITION BY file_path ORDER BY split_start)"
    missing_bytes = "file_size - sum(bytes) OVER (PARTITION BY file_path)"
    flag_exprs = {
        "marked": f"{missing_bytes} IN ({len(_UTF8_BOM) - 1}, {len(_UTF8_BOM)}) AND NOT file_path RLIKE {quoted(_COMPRESSED_FILE_PATTERN)}",
        "starts_filled": f"first(starts_filled) {file_window}",
    }
    offset_and_header_exprs = {
        "lines_before_in_file": f"sum(line_count) {file_window} - line_count + int(marked AND NOT starts_filled)",
        "header": f"first(header) {file_window}",
    }
    return (
        splits_df.withColumns({name: F.expr(sql) for name, sql in flag_exprs.items()})
        .filter("line_count > 0")
        .withColumns(
            {name: F.expr(sql) for name, sql in offset_and_header_exprs.items()}
        )
        .withColumn(
            "header",
            F.expr(
                f"if(marked, concat({quoted(_UTF8_BOM)}, if(starts_filled, header, '')), header)"
            ),
        )
    )


def _split_archived_lines(archive_df: DataFrame) -> DataFrame:
    return archive_df.select(
        "file_id", "file_name", *named_columns(lines=csv_text.split_lines("content"))
    )


def _with_layout(df: DataFrame) -> DataFrame:
    """Replace the ``header`` column with the ``layout`` parsed from it."""
    return (
        df.select("*", *named_columns(names=csv_text.header_names("header")))
        .select("*", *named_columns(layout=csv_text.layout("names")))
        .drop("header", "names")
    )
