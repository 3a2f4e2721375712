"""Streaming jobs, each run until all available input has been processed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from dockline.plans.reporting import DashboardSource
from dockline.plans.scoring import PREDICTIONS
from dockline.queries.workspace import prepare_landing_folder, trained_model_folder
from dockline.session import create_scratch_folder
from dockline.sources.extracts import stream_extract_lines
from dockline.sources.releases import current_release
from dockline.sources.tables import read_table, stream_table
from dockline.sources.warehouse import open_warehouse
from dockline.streaming import ingest, running_reports, scoring, warehouse


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the extracts in three micro-batches and return the main columns of the staging table."""
    files_per_batch = math.ceil(
        read_table(spark, data_dir, "extract_files").count() / 3
    )
    lines_df = stream_extract_lines(
        spark, prepare_landing_folder(spark, data_dir), files_per_batch
    )
    output_dir = create_scratch_folder(spark)
    ingest.stage_extracts(lines_df, output_dir).awaitTermination()
    return ingest.read_staged_records(spark, output_dir).select(
        "file_id",
        "record_no",
        "order_item_id",
        "order_id",
        "order_date",
        "customer_id",
        "order_city",
        "delivery_status",
        "sales",
    )


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a new warehouse and return the fact table joined to its dimensions."""
    warehouse_dir = create_scratch_folder(spark)
    warehouse.maintain_warehouse(
        stream_table(spark, data_dir, "order_feed"), warehouse_dir
    ).awaitTermination()
    return warehouse.denormalize_fact(open_warehouse(spark, warehouse_dir))


def stream_mode_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shipping mode scorecard from the streamed feed, with corrections applied."""
    return _run_streaming_report(spark, data_dir, running_reports.ModeScorecard())


def stream_daily_market_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipments and late deliveries per shipping day and market, including late-arriving records."""
    return _run_streaming_report(spark, data_dir, running_reports.DailyMarketLateness())


def stream_score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly error cost from the score and outcome streams."""
    return _run_streaming_report(spark, data_dir, running_reports.ScoreOutcomes())


def stream_scenario_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each submitted what-if order with the saved classifier, deduplicating retries."""
    output_dir = create_scratch_folder(spark)
    scoring.score_scenario_stream(
        stream_table(spark, data_dir, "order_scenarios"),
        DashboardSource(spark, data_dir),
        trained_model_folder(spark, data_dir),
        output_dir,
    ).awaitTermination()
    return current_release(spark, output_dir).read(PREDICTIONS)


def _run_streaming_report(
    spark: SparkSession, data_dir: str, report: running_reports.RunningReport
) -> DataFrame:
    output_dir = create_scratch_folder(spark)
    report.follow(spark, data_dir, output_dir).awaitTermination()
    return current_release(spark, output_dir).read(running_reports.REPORT)
