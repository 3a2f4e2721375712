"""A small synthetic dataset covering the edge cases that the input tables may contain.

Values are sampled from short lists to produce ties and duplicates. Any optional column can be
null, keys are skewed so that one holds a third of the rows, numbers reach their type limits, and
the extracts are deliberately corrupted.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from dockline import schemas
from tests.builders import build_csv_extract, write_tables

EDGE_CASE_STRINGS = [
    "Alder",
    "alder",
    "Alder ",
    "Élan",
    "",
    'Pipe 3/4", cut',
    "O'Dell\\",
    "UNKNOWN",
]
EDGE_CASE_DATES = [
    "1/31/2024 22:56",
    "02/01/2024 00:05",
    "2024-02-29 23:59:59",
    "12/31/2023 9:00",
    "1/1/2017 0:00",
    "1/1/0001 0:00",
    "10/10/1582 1:00",
    "9999-12-31 23:59:59",
    "2/30/2024 1:00",
    "4/9/2024 24:00",
    "2024-1-05 10:00:00",
    " 1/31/2024 22:56",
    "1/31/24 22:56",
    "junk",
]
EDGE_VALUES_BY_TYPE = {
    "string": EDGE_CASE_STRINGS,
    "bigint": [1, 2, 3, 2**40],
    "smallint": [0, 1, 2, 4, 7, -3, 32767, -32768],
    "tinyint": [0, 1, 5],
    "boolean": [True, False],
    "decimal(6,4)": ["0", "0.05", "0.125", "1", "-0.3333", "99.9999"],
    "decimal(10,6)": ["0", "52.547362", "-179.999999"],
    "decimal(10,2)": ["0", "0.01", "19.99", "-5.00", "99999999.99"],
    "decimal(12,2)": [
        "0",
        "0.10",
        "0.30",
        "120.00",
        "-0.01",
        "2000.00",
        "19.99",
        "9999999999.99",
    ],
}
EDGE_VALUES_BY_COLUMN = {
    "order_date": EDGE_CASE_DATES,
    "shipping_date": EDGE_CASE_DATES,
    "delivery_status": [
        "Late delivery",
        "Shipping on time",
        "Advance shipping",
        "Shipping canceled",
        "late delivery",
    ],
    "market": ["North", "north", "Süd"],
    "origin_market": ["North", "Süd", "Nowhere"],
    "country": ["Alder", "Élan"],
    "year": [2023, 2024],
    "month_number": [1, 2, 12, 13],
    "month_name": ["January", "February"],
    "model_name": ["ash", "Birch", "cedar"],
    "p_late": [
        0.5,
        0.3,
        0.7,
        0.4,
        0.0,
        -0.0,
        1.0,
        1e-300,
        0.5 + 1e-15,
        0.29999999999999993,
        1.5,
        -0.1,
        float("nan"),
    ],
    "order_id": range(60),
    "customer_id": range(100, 125),
    "product_card_id": range(200, 218),
    "customer_key": range(1, 23),
    "product_key": range(1, 15),
    "shipping_mode_key": range(1, 6),
    "order_geography_key": range(1, 17),
    "customer_geography_key": range(1, 17),
}
MALFORMED_VALUES = [
    "1e3",
    " 5",
    "5.",
    ".5",
    "1,5",
    "two",
    "9" * 25,
    "N/A",
    "1.005",
    "+7",
    "007",
    "-0.004",
    "x" * 300,
]

_START = datetime(2023, 12, 27, tzinfo=UTC)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Generate edge-case data for every input table and write it to ``output_dir``."""
    rng = random.Random(seed)

    def sample_value(values):
        draw = rng.random()
        return None if draw < 0.05 else values[0] if draw < 0.38 else rng.choice(values)

    def build_row(table: str, **overrides) -> dict:
        dtypes = {
            name: dtype
            for name, dtype in schemas.TABLES[table].items()
            if name not in overrides
        }
        return {
            name: sample_value(
                EDGE_VALUES_BY_COLUMN.get(name) or EDGE_VALUES_BY_TYPE[dtype]
            )
            for name, dtype in dtypes.items()
        } | overrides

    def sample_timestamp() -> datetime:
        return _START + timedelta(hours=rng.randrange(24 * 70))

    def build_feed_row(position: int) -> dict:
        return build_row(
            "order_feed",
            feed_pos=position,
            received_at=sample_timestamp(),
            order_item_id=sample_value(range(560, 680)),
        )

    def build_corrupted_extract(num_records: int) -> bytes:
        records = [build_feed_row(0) for _ in range(num_records)]
        for record in records[::3]:
            record[rng.choice(schemas.LINE_COLUMNS).name] = rng.choice(MALFORMED_VALUES)
        extra_columns = [
            schemas.LineColumn("note", "Note, internal", "string"),
            schemas.LineColumn("note", "Sales", "string"),
        ]
        columns = (
            rng.sample(schemas.STORED_COLUMNS, len(schemas.STORED_COLUMNS))
            + extra_columns
        )
        return (
            b"\n"
            + build_csv_extract(records, columns, rng.choice(["\n", "\r\n"]))
            + b'\r\n1,2\n"unclosed,3\n \nlast'
        )

    dates = [
        date(2023, 12, 25) + timedelta(days=offset)
        for offset in (*range(12), 14, 40, 41, 100)
    ]
    date_keys = [int(f"{day:%Y%m%d}") for day in dates]
    extracts = [build_corrupted_extract(num_records) for num_records in (220, 30, 1)]
    extracts += [
        extracts[1],
        b"",
        b"\r\n",
        build_csv_extract([]),
        build_csv_extract([build_feed_row(0)], schemas.LINE_COLUMNS[1:]),
    ]
    scenarios = [
        build_row("order_scenarios", scenario_id=i, submitted_at=sample_timestamp())
        for i in range(150)
    ]
    valid_values = {
        "days_for_shipping_scheduled": 10,
        "order_item_quantity": 1,
        "order_day_of_week": 7,
        "order_month": 12,
    }
    scenarios = [
        scenario | valid_values if scenario["scenario_id"] % 3 else scenario
        for scenario in scenarios
    ]
    scores = [
        build_row(
            "score_log",
            score_id=i,
            scored_at=sample_timestamp(),
            model_name=rng.choice(EDGE_VALUES_BY_COLUMN["model_name"]),
            order_item_id=sample_value(range(-5, 300)),
        )
        for i in range(700)
    ]
    return write_tables(
        output_dir,
        dim_date=[
            build_row("dim_date", date_key=key, full_date=day)
            for key, day in zip(date_keys, dates)
        ],
        dim_customer=[
            build_row("dim_customer", customer_key=key, customer_id=98 + key)
            for key in range(1, 21)
        ],
        dim_product=[
            build_row("dim_product", product_key=key, product_card_id=198 + key)
            for key in range(1, 14)
        ],
        dim_geography=[
            build_row("dim_geography", geography_key=key) for key in range(1, 16)
        ],
        dim_shipping_mode=[
            {"shipping_mode_key": key, "shipping_mode_name": EDGE_CASE_STRINGS[key]}
            for key in range(1, 5)
        ],
        fact_orders=[
            build_row(
                "fact_orders",
                order_item_id=i,
                order_id=sample_value(EDGE_VALUES_BY_COLUMN["order_id"]) or 0,
                order_date_key=sample_value([*date_keys, 19000101]),
                shipping_date_key=sample_value([*reversed(date_keys), 99991231]),
            )
            for i in range(600)
        ],
        order_feed=[
            build_feed_row(position) for position in rng.sample(range(-50, 5000), 400)
        ],
        extract_files=[
            {
                "file_id": file_id,
                "file_name": "lines.csv",
                "received_at": sample_timestamp(),
                "content": content,
            }
            for file_id, content in zip((9, 10, -1, 100, 3, 4, 5, 6), extracts)
        ],
        order_scenarios=scenarios + scenarios[:10],
        score_log=scores + scores[::20],
    )
