"""End-to-end tests for the refresh pipeline."""

from __future__ import annotations

import pytest

from dockline.errors import MissingInputError
from dockline.operators import cutoffs, kpis
from dockline.operators.classifiers import Boosting
from dockline.operators.features import NUMERIC_FEATURES
from dockline.plans import analysis
from dockline.plans.model_report import read_model_report
from dockline.plans.refresh import refresh_all
from dockline.queries.models import end_to_end_refresh
from dockline.queries.workspace import prepare_landing_folder
from tests.builders import build_csv_extract, write_tables

FAST_BOOSTING = Boosting(max_rounds=3)


def stop(*arguments):
    raise InterruptedError


def build_late_lines_extract(item_ids):
    base_line = {
        "order_id": 1,
        "order_date": "1/2/2025 3:00",
        "delivery_status": "Late delivery",
    }
    return build_csv_extract(
        dict.fromkeys(NUMERIC_FEATURES, 1) | base_line | {"order_item_id": item_id}
        for item_id in item_ids
    )


def test_restart_resumes_at_first_incomplete_stage(
    spark, tiny_dir, tmp_path, monkeypatch
):
    extracts_dir = prepare_landing_folder(spark, tiny_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("dockline.plans.refresh.analyse_model", stop)
        refresh_all(spark, extracts_dir, str(tmp_path), FAST_BOOSTING)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["model", "warehouse"]

    run = refresh_all(spark, extracts_dir, str(tmp_path), FAST_BOOSTING)
    assert {
        release.number
        for release in (run.warehouse.release, run.model, run.analysis, run.snapshot)
    } == {1}
    summary = run.summary().first()
    report = read_model_report(run.model)
    assert summary[:10] == tuple(spark.table(kpis.SUMMARY.name).first())
    assert 0 < summary.training_rows < summary.total_order_lines
    assert (summary.international_rows, summary.best_model) == (0, report["champion"])
    assert round(summary.roc_auc, 4) == report["models"][summary.best_model]["roc_auc"]
    assert summary.cheapest_threshold in cutoffs.FINE_GRID
    assert [
        run.analysis.read(name).count()
        for name in (analysis.THRESHOLD_SUMMARY, analysis.FEATURE_IMPORTANCE)
    ] == [5, 12]

    rerun = refresh_all(spark, extracts_dir, str(tmp_path), Boosting(max_rounds=2))
    assert [
        release.number
        for release in (rerun.warehouse.release, rerun.model, rerun.analysis)
    ] == [1, 2, 2]


def test_new_extracts_rerun_stages(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for day in (1, 2):
        (tmp_path / "in" / f"day {day}.csv").write_bytes(
            build_late_lines_extract([day])
        )
        run = refresh_all(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        assert run.summary().first().total_order_lines == day


def test_snapshot_is_written_when_training_data_has_single_class(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        extract_files=[{"file_id": 1, "content": build_late_lines_extract(range(5))}],
    )
    summary = end_to_end_refresh(spark, data_dir).first()
    assert (summary.total_order_lines, summary.late_delivery_rate_pct) == (5, 100)
    assert summary[10:] == (5, 0, None, None, None)


def test_all_stages_run_on_minimal_dataset(spark, tmp_path):
    content = build_late_lines_extract(range(5)).replace(
        b"Late delivery", b"Shipping on time", 2
    )
    summary_df = end_to_end_refresh(
        spark,
        write_tables(tmp_path, extract_files=[{"file_id": 1, "content": content}]),
    )
    assert summary_df.first()[10:14] == (5, 0, "logistic", None)


def test_failed_load_stops_downstream_stages(spark, tmp_path):
    with pytest.raises(MissingInputError):
        refresh_all(spark, str(tmp_path / "absent"), str(tmp_path / "out"))
    assert not list(tmp_path.iterdir())
