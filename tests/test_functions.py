"""Tests that check scalar SQL expressions against Python's decimal, datetime and csv modules."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from dockline.functions import csv_text, dates, risk
from dockline.functions.arithmetic import population_deviation, ratio
from dockline.functions.expressions import quoted


def evaluate_expression(spark, expression, schema, values):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).selectExpr(expression).collect()
    ]


def test_ratio_rounds_exact_halves_away_from_zero(spark):
    rng = random.Random(3)
    pairs = [(57, 200), (-57, 200), (57, -200), (2849999999, 10**10), (10**15 + 1, 8)]
    pairs += [
        (rng.randint(-5000, 5000), rng.choice([3, 7, 8, 40, 200, 999]))
        for _ in range(2000)
    ]
    expected = [
        (Decimal(numerator) / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for numerator, denominator in pairs
    ]
    assert (
        evaluate_expression(
            spark, ratio("top", "bottom"), "top long, bottom long", pairs
        )
        == expected
    )


def test_ratio_is_null_for_zero_denominator_or_null_input(spark):
    assert (
        evaluate_expression(
            spark,
            ratio("top", "bottom"),
            "top int, bottom int",
            [(1, 0), (1, None), (None, 1)],
        )
        == [None] * 3
    )


def test_population_deviation_divides_by_non_null_count(spark):
    assert evaluate_expression(
        spark, population_deviation("days"), "days int", [-1, 0, 1, 0, 4, None]
    ) == [Decimal("1.72")]
    assert evaluate_expression(
        spark, population_deviation("days"), "days int", [65535, -65535]
    ) == [Decimal(65535)]


def test_parse_timestamp_accepts_only_complete_valid_timestamps(harsh_spark):
    valid_cases = {
        "1/31/2018 22:56": datetime(2018, 1, 31, 22, 56),
        "02/09/2024 07:05": datetime(2024, 2, 9, 7, 5),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        # This time falls in a DST gap in the session time zone.
        "9/29/2024 2:30": datetime(2024, 9, 29, 2, 30),
    }
    invalid_inputs = [
        None,
        "",
        "2/30/2018 1:00",
        "13/5/2024 7:00",
        "4/9/2024 24:00",
        "1/1/2024 1:5",
        "1/1/0000 1:00",
    ]
    invalid_inputs += [
        "1/1/2024 1:00\n",
        "2024-01-01",
        "2024-01-01T10:00:00",
        "2023-02-29 00:00:00",
        "2024-01-01 10:00:60",
    ]
    parsed = evaluate_expression(
        harsh_spark,
        dates.parse_timestamp("text"),
        "text string",
        [*valid_cases, *invalid_inputs],
    )
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_parse_timestamp_supports_custom_formats(spark):
    day_first_formats = {r"(\d\d)\.(\d\d)\.(\d{4})": "$3-$2-$1"}
    parsed = evaluate_expression(
        spark,
        dates.parse_timestamp("text", day_first_formats),
        "text string",
        ["31.01.2024", "1/31/2024 0:00"],
    )
    assert parsed == [datetime(2024, 1, 31), None]


def test_utc_periods_ignore_session_time_zone(harsh_spark):
    instant = "timestamp'2024-03-31 23:59:59Z'"
    periods = harsh_spark.range(1).selectExpr(
        dates.utc_day(instant), dates.utc_week(instant), dates.utc_month(instant)
    )
    assert periods.first() == (date(2024, 3, 31), date(2024, 3, 25), date(2024, 3, 1))


def test_quoted_text_round_trips_as_sql_literal(spark):
    text = 'it\'s \\ a "test" \\n ${env:HOME} {x} 凧\n'
    assert spark.range(1).selectExpr(quoted(text)).first()[0] == text


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(5)
    records = [
        ["".join(rng.choices('a,"é \\', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(500)
    ]
    records.append(['long, "quoted" ' * 20_000, "", "", ""])
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        ).writerow(record)
        lines.append(buffer.getvalue())
    assert (
        evaluate_expression(spark, csv_text.split_fields("line"), "line string", lines)
        == records
    )


def test_split_fields_rejects_malformed_quoting_but_allows_quotes_in_unquoted_fields(
    spark,
):
    lines = ['a,"b', 'a,"b""', '"a"b,c', 'Pipe 3/4",b']
    fields = evaluate_expression(
        spark, csv_text.split_fields("line"), "line string", lines
    )
    assert fields == [None, None, None, ['Pipe 3/4"', "b"]]


def test_risk_band_and_outcome_lower_bounds_are_inclusive(spark):
    scores = [0.39, 0.4, 0.5, 0.7, 1.0, 1.01, -0.01, float("nan"), None]
    bands = evaluate_expression(spark, risk.risk_band(), "p_late double", scores)
    outcomes = evaluate_expression(
        spark, risk.predicted_outcome(), "p_late double", scores
    )
    assert bands == [
        "low",
        "moderate",
        "moderate",
        "high",
        "high",
        None,
        None,
        None,
        None,
    ]
    assert outcomes == [
        "ON-TIME",
        "ON-TIME",
        "LATE",
        "LATE",
        "LATE",
        None,
        None,
        None,
        None,
    ]
