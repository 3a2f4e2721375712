"""Tests for the join and ordering operators that distribute large and skewed data across tasks."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import functions as F

from dockline.operators.joins import Lookup, join_lookups
from dockline.operators.ordering import (
    first_per_key,
    last_per_key,
    with_row_number,
    with_running_totals,
)
from tests.builders import to_sorted_tuples

NUM_ROWS = 9000


def skewed_rows(spark):
    """Build a skewed DataFrame where half of the rows have key 7 and a quarter have a null key."""
    return spark.range(NUM_ROWS).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 3 THEN id END AS key"
    )


def names(spark):
    return spark.range(NUM_ROWS // 2).selectExpr(
        "id AS key", "concat('name ', id) AS name"
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_is_broadcast_only_within_threshold(spark, harsh_spark):
    broadcast_df = join_lookups(
        skewed_rows(spark), [Lookup(names(spark), ["key"])], "id"
    )
    shuffled_df = join_lookups(
        skewed_rows(harsh_spark), [Lookup(names(harsh_spark), ["key"])], "id"
    )
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_df)
    assert "Broadcast" not in get_physical_plan(shuffled_df)
    expected_df = skewed_rows(spark).join(names(spark), "key", "left")
    assert (
        to_sorted_tuples(broadcast_df)
        == to_sorted_tuples(shuffled_df)
        == to_sorted_tuples(expected_df, "id", "key", "name")
    )


def test_hot_and_null_keys_are_distributed_across_all_partitions(harsh_spark):
    joined_df = join_lookups(
        skewed_rows(harsh_spark), [Lookup(names(harsh_spark), ["key"])], "id"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 3
    assert max(partition_sizes) < 1.1 * NUM_ROWS / 3


def test_null_safe_join_is_opt_in(harsh_spark):
    df = harsh_spark.createDataFrame([(1, None), (2, "a")], "id int, key string")
    lookup_df = harsh_spark.createDataFrame(
        [(None, "none"), ("a", "some")], "key string, name string"
    )
    assert to_sorted_tuples(
        join_lookups(df, [Lookup(lookup_df, ["key"], "inner")], "id"), "name"
    ) == [("some",)]
    assert to_sorted_tuples(
        join_lookups(df, [Lookup(lookup_df, ["key"], nulls_match=True)], "id"), "name"
    ) == [("none",), ("some",)]


def test_first_and_last_per_key_return_whole_rows_including_nulls(spark):
    rows = [("a", 2, "x"), ("a", 1, None), (None, 4, "y"), (None, 3, "z")]
    df = spark.createDataFrame(rows, "key string, at int, note string")
    assert to_sorted_tuples(first_per_key(df, ["key"], "at")) == [
        (None, 3, "z"),
        ("a", 1, None),
    ]
    assert to_sorted_tuples(last_per_key(df, ["key"], "at")) == [
        (None, 4, "y"),
        ("a", 2, "x"),
    ]


def test_row_numbers_are_consecutive_across_range_partitions(harsh_spark):
    df = harsh_spark.range(NUM_ROWS).selectExpr("id", "hash(id) % 3 AS grade")
    result_df = with_row_number(df, [F.desc("grade"), "id"], "number", after=100)
    assert len(result_df.inputFiles()) == 3
    assert "SinglePartition" not in get_physical_plan(result_df)
    sorted_rows = sorted(result_df.collect(), key=lambda row: (-row.grade, row.id))
    assert [row.number for row in sorted_rows] == list(range(101, 101 + NUM_ROWS))


def test_running_totals_accumulate_across_range_partitions(harsh_spark):
    df = harsh_spark.range(NUM_ROWS).selectExpr(
        "hash(id) AS at", "id % 7 - 2 AS amount"
    )
    result_df = with_running_totals(df, ["at"], total="amount", place="1")
    assert "SinglePartition" not in get_physical_plan(result_df)
    _, amounts, totals, positions = zip(*to_sorted_tuples(result_df))
    assert list(totals) == list(accumulate(amounts))
    assert list(positions) == list(range(1, NUM_ROWS + 1))
