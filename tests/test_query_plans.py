"""Tests for the physical plan properties that queries need in order to scale."""

from __future__ import annotations

import re

import pytest

from dockline.operators.joins import anti_join_table, semi_join_batch
from dockline.operators.ordering import first_per_key_sorted
from dockline.operators.records import stage_records
from dockline.queries import analyses, evaluation, features, ingestion, kpis, warehouse
from dockline.queries.workspace import prepare_landing_folder
from dockline.session import materialize, session_settings
from dockline.sources.extracts import read_extract_lines


def get_formatted_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.mark.parametrize(
    "query",
    [
        ingestion.csv_type_conformance,
        ingestion.feed_duplicate_report,
        warehouse.build_fact_orders,
        analyses.customer_cost_to_serve,
        analyses.late_lane_pareto,
        analyses.open_lines_daily,
        features.stratified_split,
        features.assemble_features,
        evaluation.roc_auc,
    ],
)
def test_large_queries_avoid_single_partitions_cross_joins_and_python_udfs(
    spark, tiny_dir, query
):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|EvalPython",
        get_formatted_plan(query(spark, tiny_dir)),
    )


def test_view_prunes_unused_columns(spark, tiny_dir):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_formatted_plan(kpis.top_problem_routes(spark, tiny_dir)),
    )
    assert sorted(schema.count(":") for schema in read_schemas) == [2, 2, 5]


def test_filters_are_pushed_down_to_scans(spark, tiny_dir):
    pushed_filters = " ".join(
        re.findall(
            r"PushedFilters: (.*)",
            get_formatted_plan(evaluation.confusion_matrix(spark, tiny_dir)),
        )
    )
    assert "In(delivery_status" in pushed_filters
    assert "LessThanOrEqual(p_late,1.0)" in pushed_filters


def test_worklist_applies_window_group_limit_before_shuffle(spark, tiny_dir):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_formatted_plan(evaluation.expedite_worklist(spark, tiny_dir)),
    )


def test_filtering_on_validation_result_does_not_reparse_records(spark, tiny_dir):
    assert (
        get_formatted_plan(ingestion.csv_type_conformance(spark, tiny_dir)).count(
            "split(raw_record"
        )
        == 1
    )


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", get_formatted_plan(df), re.MULTILINE))


def test_records_are_not_shuffled_before_parsing(spark, tiny_dir):
    def parse(records_df):
        assert count_shuffles(records_df) == 0
        return records_df

    assert (
        stage_records(
            read_extract_lines(spark, prepare_landing_folder(spark, tiny_dir)), parse
        ).count()
        > 0
    )


def test_sorted_deduplication_uses_one_shuffle_and_prefilters_hot_key(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 7, id div 2) AS line", "5000 - id AS arrival"
    )
    deduplicated_df = first_per_key_sorted(df, "line", "arrival", df)
    assert count_shuffles(deduplicated_df) == 1 and "2003" in get_formatted_plan(
        deduplicated_df
    )
    assert (
        deduplicated_df.collect()
        == df.groupBy("line").min("arrival").orderBy("line").collect()
    )


def test_plans_avoid_row_expansion_and_dense_vectors(spark, tiny_dir):
    assert "Expand" not in get_formatted_plan(
        kpis.segment_profitability(spark, tiny_dir)
    )
    assert not re.search(
        "UDF|posexplode",
        get_formatted_plan(features.assemble_features(spark, tiny_dir)),
    )


def test_small_batch_join_avoids_shuffle_and_pushes_down_separate_range_for_old_id(
    spark,
):
    table_df = materialize(spark.range(1_000_000))
    batch_df = spark.range(999_998, 1_000_001).union(spark.range(5, 6))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        matched_df = semi_join_batch(table_df, batch_df, "id")
        pushed_filters = re.search(
            r"PushedFilters: (.*)", get_formatted_plan(matched_df)
        )[1]
        assert count_shuffles(matched_df) == 0
        assert re.findall(r"\(id,(\d+)\)", pushed_filters) == [
            "5",
            "5",
            "999998",
            "1000000",
        ]
        assert anti_join_table(batch_df, table_df, "id").collect() == [(1_000_000,)]
