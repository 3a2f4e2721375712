"""Tests for reading CSV extracts. The malformed records are synthetic."""

from __future__ import annotations

import codecs
import gzip
from datetime import datetime
from decimal import Decimal

import pytest

from dockline import schemas
from dockline.errors import MissingInputError
from dockline.functions.csv_text import Dialect
from dockline.operators import conformance, records
from dockline.plans.load import QUARANTINE, load_warehouse
from dockline.queries import ingestion, streams
from dockline.queries.workspace import prepare_landing_folder
from dockline.sources.extracts import read_extract_lines, unpack_archive
from tests.builders import (
    build_csv_extract,
    build_dataframe,
    to_sorted_tuples,
    write_tables,
)

BASE_ORDER_LINE = {"order_item_id": "1", "order_id": "10"}


def build_archive(spark, *contents):
    return build_dataframe(
        spark,
        "extract_files",
        (
            {"file_id": file_id, "content": content}
            for file_id, content in enumerate(contents)
        ),
    )


def conform_extracts(spark, *contents):
    return conformance.conform(
        records.parse_archived_records(build_archive(spark, *contents))
    )


def test_conform_preserves_text_and_rounds_numbers(spark):
    raw_values = {
        "order_country": "México",
        "category_name": 'Baby, "new" ',
        "customer_zipcode": "00725",
        "customer_city": "N/A",
        "customer_state": "n/a",
        "sales": "-1.005",
        "order_item_quantity": "+007",
        "order_date": "1/31/2018 22:56",
        "shipping_date": "junk",
    }
    valid_df = conformance.filter_valid_records(
        conform_extracts(
            spark,
            build_csv_extract(
                [BASE_ORDER_LINE | raw_values], schemas.STORED_COLUMNS[::-1], "\r\n"
            ),
        )
    )
    assert to_sorted_tuples(valid_df, *raw_values) == [
        (
            "México",
            'Baby, "new" ',
            "00725",
            None,
            "n/a",
            Decimal("-1.01"),
            7,
            datetime(2018, 1, 31, 22, 56),
            None,
        )
    ]


def test_dialect_supports_custom_null_markers_and_date_formats(spark):
    dialect = Dialect(
        null_markers=["", "-"], date_forms={r"(\d{4})(\d\d)(\d\d)": "$1-$2-$3"}
    )
    raw_values = {"sales": "-", "customer_state": "NA", "order_date": "20250131"}
    conformed = conformance.conform(
        records.parse_archived_records(
            build_archive(spark, build_csv_extract([BASE_ORDER_LINE | raw_values]))
        ),
        dialect,
    )
    assert to_sorted_tuples(
        conformance.filter_valid_records(conformed), *raw_values
    ) == [(None, "NA", datetime(2025, 1, 31))]


def test_reports_first_rejection_reason_and_first_column_by_name(spark):
    cases = [
        ({"sales": "1e3"}, "bad_number", "sales"),
        ({"sales": " 5"}, "bad_number", "sales"),
        ({"sales": "1,5"}, "bad_number", "sales"),
        ({"sales": "9999999999.995"}, "bad_number", "sales"),
        ({"order_item_quantity": "1.0"}, "bad_number", "order_item_quantity"),
        (
            {"late_delivery_risk": "128", "sales": ".5"},
            "bad_number",
            "late_delivery_risk",
        ),
        (
            {"latitude": "5.", "sales": "two", "market": "m" * 51},
            "bad_number",
            "latitude",
        ),
        (
            {"market": "m" * 51, "customer_zipcode": "é" * 21, "order_id": ""},
            "too_long",
            "customer_zipcode",
        ),
        ({"order_item_id": "NULL", "order_id": ""}, "missing_id", "order_id"),
        ({"market": "é" * 50, "product_category_id": "never stored"}, None, None),
    ]
    conformed = conform_extracts(
        spark,
        build_csv_extract(BASE_ORDER_LINE | raw_values for raw_values, *_ in cases),
    )
    validation_results = to_sorted_tuples(
        conformed, "record_no", "reason", "column_name"
    )
    assert validation_results == [
        (record_no, reason, column)
        for record_no, (_, reason, column) in enumerate(cases, 1)
    ]


def test_invalid_records_and_files_are_rejected_with_raw_text(spark):
    malformed_csv = (
        build_csv_extract([])
        + b'1,2\r\n\r\n"open,\xe9\n'
        + build_csv_extract([BASE_ORDER_LINE]).splitlines()[1]
    )
    conformed = conform_extracts(spark, malformed_csv, b"Order Item Id\n5\n", b"")
    assert to_sorted_tuples(
        conformance.rejected(conformed), "file_id", "record_no", "reason", "raw_record"
    ) == [
        (0, 1, "malformed", "1,2"),
        (0, 2, "malformed", '"open,é'),
        (1, 1, "missing_header", "5"),
    ]
    assert to_sorted_tuples(
        conformance.filter_valid_records(conformed), "file_id", "record_no"
    ) == [(0, 3)]


def test_large_archived_file_preserves_record_numbers_across_chunks(harsh_spark):
    record_count = 2 * records.RECORDS_PER_CHUNK + 1
    content = build_csv_extract(
        {"order_item_id": record_no, "order_id": 1}
        for record_no in range(1, record_count + 1)
    )
    actual = to_sorted_tuples(
        conform_extracts(harsh_spark, content), "record_no", "order_item_id"
    )
    assert actual == [
        (record_no, record_no) for record_no in range(1, record_count + 1)
    ]


def test_record_order_is_preserved_across_splits_and_files(harsh_spark, tmp_path):
    ids_by_file = {
        "file_id=9.csv": range(0, 1500),
        "file_id=10.csv": range(1500, 1502),
        "a.csv": range(1502, 2500),
    }
    for file_name, line_ids in ids_by_file.items():
        (tmp_path / file_name).write_bytes(
            b"\n" * 20_000
            + build_csv_extract({"order_item_id": line_id} for line_id in line_ids)
        )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(build_csv_extract([{"order_item_id": 2500}]))
    )
    lines = read_extract_lines(harsh_spark, str(tmp_path))
    assert lines.select("file_path", "split_start").distinct().count() > 8

    sorted_rows = (
        records.stage_records(lines, conformance.conform).orderBy("feed_pos").collect()
    )
    assert [row.order_item_id for row in sorted_rows] == list(range(2501))
    assert [row.record_no for row in sorted_rows] == [
        *range(1, 1501),
        1,
        2,
        *range(1, 999),
        1,
    ]
    assert (
        sorted_rows[0].file_id,
        sorted_rows[1500].file_id,
        len({row.file_id for row in sorted_rows}),
    ) == (9, 10, 4)


def test_unpack_archive_restores_exact_bytes(spark, tmp_path):
    contents = [bytes(range(256)), b""]
    unpack_archive(build_archive(spark, *contents), str(tmp_path / "landing zone"))
    assert [
        path.read_bytes() for path in sorted((tmp_path / "landing zone").iterdir())
    ] == contents


def test_missing_directory_error_includes_path(spark, tmp_path):
    with pytest.raises(MissingInputError, match="absent"):
        read_extract_lines(spark, str(tmp_path / "absent"))


def test_all_readers_treat_byte_order_mark_as_text(harsh_spark, tmp_path):
    def build_content(line_id, prefix=b"", line_ending="\n"):
        return prefix + build_csv_extract(
            [BASE_ORDER_LINE | {"order_item_id": line_id}],
            schemas.STORED_COLUMNS,
            line_ending,
        )

    bom = codecs.BOM_UTF8
    bom_on_extra_column = bom + b"".join(
        b"Note," + line for line in build_content(6).splitlines(keepends=True)
    )
    contents = [
        build_content(1, b"\n\r\n").rstrip(),
        build_content(2, bom),
        build_content(3, bom, "\r\n").rstrip(),
        build_content(4, bom + b"\n"),
        bom,
        bom_on_extra_column,
    ]
    extract_files = [
        {"file_id": file_id, "content": content}
        for file_id, content in enumerate(contents, 1)
    ]
    data_dir = write_tables(tmp_path, extract_files=extract_files)

    def get_file_ids(query, condition="true"):
        return [
            file_id
            for (file_id,) in to_sorted_tuples(
                query(harsh_spark, data_dir).filter(condition), "file_id"
            )
        ]

    assert get_file_ids(ingestion.csv_header_check, "is_loadable") == [1, 6]
    assert get_file_ids(ingestion.load_reconciliation, "loaded > 0") == [1, 6]
    for query in (
        ingestion.csv_extract_read,
        ingestion.csv_type_conformance,
        streams.stream_csv_ingest,
    ):
        assert get_file_ids(query) == [1, 6]
    warehouse = load_warehouse(
        harsh_spark,
        prepare_landing_folder(harsh_spark, data_dir),
        str(tmp_path / "warehouse"),
    )
    assert to_sorted_tuples(warehouse["fact_orders"], "order_item_id") == [(1,), (6,)]
    quarantined_rows = to_sorted_tuples(
        ingestion.csv_reject_quarantine(harsh_spark, data_dir)
    )
    assert [row[:2] for row in quarantined_rows] == [(2, 1), (3, 1), (4, 1), (4, 2)]
    assert (
        to_sorted_tuples(warehouse.release.read(QUARANTINE).drop("file_name"))
        == quarantined_rows
    )
