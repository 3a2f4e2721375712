"""Streaming results are the same regardless of batch boundaries, arrival order and restarts."""

from __future__ import annotations

import os
import random
import time
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dockline.errors import DocklineError
from dockline.operators import dimensions
from dockline.operators.feed import parse_feed_lines
from dockline.plans import increments
from dockline.plans.load import QUARANTINE, require_valid_keys
from dockline.plans.scoring import PREDICTIONS
from dockline.queries.sql import reference_sql
from dockline.session import get_shared_folder
from dockline.sources.extracts import stream_extract_lines
from dockline.sources.releases import Draft, current_release
from dockline.sources.tables import read_table, stream_table
from dockline.sources.warehouse import clone_warehouse, open_warehouse
from dockline.streaming import batches, ingest, running_reports, warehouse
from tests.builders import build_arrow_table, build_order_feed, to_sorted_tuples
from tests.compare import assert_same_rows, connect_duckdb

NUM_BATCHES = 3


def write_source_batch(source_dir, input_dir, table, batch_index):
    """Write one batch of the table's rows, shuffled first to simulate out-of-order arrival.

    Each file's modification time is a year earlier than the previous one's, to simulate a backfill.
    """
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    shuffled_indices = random.Random(table).sample(range(len(rows)), len(rows))
    (input_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    path = input_dir / f"{table}.parquet" / f"{batch_index}.parquet"
    mtime = time.time() - batch_index * 365 * 86_400
    pq.write_table(rows.take(shuffled_indices[batch_index::NUM_BATCHES]), path)
    os.utime(path, (mtime, mtime))


@contextmanager
def crashing(after_publishing):
    """Inject a failure just before or after the next micro-batch publishes, and expect the query to fail."""
    original_publish = Draft.publish

    def failing_publish(draft, **metadata):
        if after_publishing:
            original_publish(draft, **metadata)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(Draft, "publish", failing_publish)
        yield


def run_with_crash_recovery(start_query, batch_index):
    """Run the query to completion. Batch 1 first crashes before publishing and batch 2 after; both are restarted."""
    if batch_index:
        with crashing(after_publishing=batch_index == 2):
            start_query().awaitTermination()
    start_query().awaitTermination()


def expected(data_dir, query_name):
    return connect_duckdb(data_dir).sql(reference_sql(query_name)).to_arrow_table()


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    monkeypatch.setattr(batches, "BATCHES_BETWEEN_COMPACTIONS", 2)


@pytest.mark.parametrize(
    ("report", "query"),
    [
        (running_reports.ModeScorecard(), "stream_mode_scorecard"),
        (running_reports.DailyMarketLateness(), "stream_daily_market_lateness"),
        (running_reports.ScoreOutcomes(), "stream_score_outcomes"),
    ],
)
def test_running_reports_retract_superseded_events(
    spark, awkward_dir, tmp_path, report, query
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    for batch_index in range(NUM_BATCHES):
        for table in report.inputs:
            write_source_batch(awkward_dir, input_dir, table, batch_index)
        run_with_crash_recovery(
            lambda: report.follow(spark, str(input_dir), output_dir), batch_index
        )
        release = current_release(spark, output_dir)
        assert release.number == batch_index + 1
        assert_same_rows(
            release.read(running_reports.REPORT).toArrow(), expected(input_dir, query)
        )


def test_out_of_order_rows_correct_warehouse_and_preserve_surrogate_keys(
    spark, awkward_dir, tmp_path
):
    input_dir = tmp_path / "in"
    warehouse_dir = str(tmp_path / "out")
    keys = {dimension: set() for dimension in dimensions.SURROGATE_KEYED}
    for batch_index in range(NUM_BATCHES):
        write_source_batch(awkward_dir, input_dir, "order_feed", batch_index)
        run_with_crash_recovery(
            lambda: warehouse.maintain_warehouse(
                stream_table(spark, str(input_dir), "order_feed"), warehouse_dir
            ),
            batch_index,
        )
        star = open_warehouse(spark, warehouse_dir)
        require_valid_keys(star)
        for dimension, previous_keys in keys.items():
            keys[dimension] = set(
                to_sorted_tuples(
                    star[dimension.table], dimension.key, *dimension.natural_key
                )
            )
            assert previous_keys <= keys[dimension]

    lines_df = parse_feed_lines(read_table(spark, awkward_dir, "order_feed"))
    for dimension in dimensions.DIMENSIONS:
        assert to_sorted_tuples(
            star[dimension.table].drop(dimension.key)
        ) == to_sorted_tuples(dimension.build(lines_df).drop(dimension.key))
    assert_same_rows(
        warehouse.denormalize_fact(star).toArrow(),
        expected(awkward_dir, "stream_warehouse_load"),
    )


def test_files_are_staged_exactly_once_regardless_of_age(spark, awkward_dir, tmp_path):
    landing_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    extracts = pq.read_table(f"{awkward_dir}/extract_files.parquet").to_pylist()
    for batch_index in range(NUM_BATCHES):
        for extract in extracts[batch_index::NUM_BATCHES]:
            path = landing_dir / f"file_id={extract['file_id']}.csv"
            path.write_bytes(extract["content"])
            if batch_index:
                os.utime(path, (1, 1))
        run_with_crash_recovery(
            lambda: ingest.stage_extracts(
                stream_extract_lines(spark, str(landing_dir)), output_dir
            ),
            batch_index,
        )

    assert_same_rows(
        ingest.read_staged_records(spark, output_dir).toArrow(),
        expected(awkward_dir, "csv_type_conformance"),
    )
    quarantine_df = (
        current_release(spark, output_dir).read(QUARANTINE).drop("file_name")
    )
    assert_same_rows(
        quarantine_df.toArrow(), expected(awkward_dir, "csv_reject_quarantine")
    )


def test_active_query_publishes_after_every_batch(spark, awkward_dir, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    write_source_batch(awkward_dir, input_dir, "order_feed", 0)
    feed_df = stream_table(spark, str(input_dir), "order_feed", files_per_batch=1)
    query = running_reports.ModeScorecard().start(
        feed_df, output_dir=output_dir, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive and current_release(spark, output_dir).number == 1
    finally:
        query.stop()


def test_stream_rejects_directory_written_by_batch_job(spark, tiny_dir, tmp_path):
    current_release(spark, str(tmp_path)).draft().publish()
    with pytest.raises(DocklineError, match="no stream checkpoint"):
        warehouse.maintain_warehouse(
            stream_table(spark, tiny_dir, "order_feed"), str(tmp_path)
        )


def test_long_running_stream_removes_temp_files_and_superseded_events(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_BETWEEN_COMPACTIONS", 15)
    (tmp_path / "order_feed.parquet").mkdir()
    for position in range(30):
        event = {
            "feed_pos": position,
            "order_item_id": position % 2,
            "shipping_mode_name": "Air",
        }
        pq.write_table(
            build_arrow_table("order_feed", [event]),
            tmp_path / "order_feed.parquet" / f"{position}.parquet",
        )
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    output_dir = str(tmp_path / "out")
    paths_before = set(scratch_dir.rglob("dockline-*"))
    feed_df = stream_table(spark, str(tmp_path), "order_feed", files_per_batch=1)
    running_reports.ModeScorecard().start(
        feed_df, output_dir=output_dir
    ).awaitTermination()
    assert set(scratch_dir.rglob("dockline-*")) == paths_before
    assert to_sorted_tuples(
        current_release(spark, output_dir).read(running_reports.LEDGER), "feed_pos"
    ) == [(28,), (29,)]


def test_batch_jobs_reject_streaming_warehouse_but_accept_its_clone(
    spark, tiny_dir, tmp_path
):
    streamed_dir = str(tmp_path / "streamed")
    clone_dir = str(tmp_path / "clone")
    warehouse.maintain_warehouse(
        stream_table(spark, tiny_dir, "order_feed"), streamed_dir
    ).awaitTermination()
    existing_customer_id = (
        clone_warehouse(spark, streamed_dir, clone_dir)["dim_customer"]
        .first()
        .customer_id
    )
    feed_df = build_order_feed(
        spark,
        {
            "order_item_id": -1,
            "order_id": -1,
            "customer_id": existing_customer_id,
            "order_city": "Newtown",
        },
    )
    for job in (
        increments.append_feed,
        increments.upsert_customers,
        increments.merge_corrections,
    ):
        with pytest.raises(DocklineError, match="maintained by a stream"):
            job(feed_df, streamed_dir)
        star = job(feed_df, clone_dir)
    require_valid_keys(star)
