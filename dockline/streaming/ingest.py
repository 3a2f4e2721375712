"""Streaming ingestion of CSV extracts into the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockline import schemas
from dockline.functions.expressions import comma_separated
from dockline.operators import conformance
from dockline.operators.records import stage_records
from dockline.plans.load import QUARANTINE
from dockline.sources.releases import Draft, current_release
from dockline.streaming.batches import publish_batches

STAGING = "staging"


def stage_extracts(
    lines_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Parse ``stream_extract_lines`` output, appending typed records to ``staging`` and rejects to ``quarantine``."""

    def stage_batch(batch_df: DataFrame, draft: Draft) -> None:
        conformed_df = stage_records(batch_df, conformance.conform).drop("feed_pos")
        draft.append(STAGING, conformance.filter_valid_records(conformed_df))
        draft.append(QUARANTINE, conformance.rejected(conformed_df))

    return publish_batches(lines_df, output_dir, stage_batch, trigger_interval)


def read_staged_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the staging table as of the last batch, or an empty DataFrame if no file has arrived yet."""
    release = current_release(spark, output_dir)
    if STAGING in release:
        return release.read(STAGING)
    columns_ddl = comma_separated(
        f"{column.name} {column.type}" for column in schemas.STORED_COLUMNS
    )
    return spark.createDataFrame([], f"file_id bigint, record_no bigint, {columns_ddl}")
