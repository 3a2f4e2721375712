"""Tests for the command-line interface."""

from __future__ import annotations

import json
from unittest.mock import patch

import pytest

from dockline import cli
from dockline.functions.risk import ErrorCosts
from dockline.operators.features import FEATURES
from tests.builders import build_csv_extract


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command, status=0, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        assert cli.main([command, *flags]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_csv_to_view_end_to_end(run, tmp_path):
    line = {
        "order_item_id": 1,
        "order_id": 1,
        "shipping_mode_name": "Barge",
        "delivery_status": "Late delivery",
    }
    (tmp_path / "lines.csv").write_bytes(build_csv_extract([line]))
    warehouse_dir = tmp_path / "warehouse"
    snapshot_dir = tmp_path / "snapshot"

    assert "fact_orders" in run(
        "load", extracts=tmp_path / "lines.csv", warehouse=warehouse_dir
    )
    assert "100.00" in run(
        "sql",
        warehouse=warehouse_dir,
        statement="SELECT late_delivery_rate_pct FROM vw_kpi_summary",
    )
    assert (
        len(
            json.loads(
                run("export-snapshot", warehouse=warehouse_dir, snapshot=snapshot_dir)
            )["paths"]
        )
        == 7
    )
    assert "Barge" in run(
        "view",
        name="vw_shipping_mode_scorecard",
        snapshot=snapshot_dir,
        use_snapshot="true",
    )
    assert "vw_market_performance" in run(
        "publish-catalog", warehouse=warehouse_dir, schema="from_the_command_line"
    )


def test_drift_is_reported_for_every_feature(run, tiny_dir):
    stdout = run("check-drift", inputs=tiny_dir, warehouse=tiny_dir)
    assert all(feature in stdout for feature in FEATURES)


def test_published_query_supersedes_previous_release(run, tiny_dir, tmp_path):
    first_release, _ = (
        json.loads(run("query", name="risk_bands", inputs=tiny_dir, output=tmp_path))
        for _ in range(2)
    )
    assert "moderate" in run("show", folder=tmp_path, name="risk_bands")
    assert run("superseded", folder=tmp_path).split() == [
        first_release["paths"]["risk_bands"][0].removesuffix("/risk_bands")
    ]


@pytest.mark.parametrize(
    ("command", "job", "folders"),
    [
        ("upsert-customers", "increments.upsert_customers", ["inputs", "warehouse"]),
        ("merge-corrections", "increments.merge_corrections", ["inputs", "warehouse"]),
        (
            "track-customers",
            "increments.record_customer_history",
            ["inputs", "warehouse", "output"],
        ),
        ("clone", "clone_warehouse", ["warehouse", "output"]),
        ("redeploy-snapshot", "reporting.redeploy_snapshot", ["warehouse", "snapshot"]),
        ("select-model", "selection.select_model", ["warehouse", "model"]),
        ("promote", "selection.promote_if_better", ["inputs", "warehouse", "model"]),
        ("calibrate", "calibration.calibrate_log", ["inputs", "warehouse", "output"]),
        ("export-lines", "reporting.export_flat_lines", ["warehouse", "output"]),
        ("train", "training.train_models", ["warehouse", "model"]),
        ("predict", "scoring.score_scenarios", ["inputs", "model", "output"]),
        (
            "score-orders",
            "scoring.score_feed",
            ["inputs", "warehouse", "model", "output"],
        ),
        (
            "compare-models",
            "model_report.compare_logged_models",
            ["inputs", "warehouse", "output"],
        ),
        ("stream-warehouse", "maintain_warehouse", ["inputs", "warehouse"]),
        ("refresh", "refresh_all", ["extracts", "output"]),
    ],
)
def test_directory_options_are_passed_to_job_in_order(
    run, tiny_dir, command, job, folders
):
    with patch(f"dockline.cli.{job}", autospec=True) as mock_job:
        run(
            command,
            **{name: tiny_dir if name == "inputs" else name for name in folders},
        )
    path_args = [
        argument for argument in mock_job.call_args.args if isinstance(argument, str)
    ]
    assert path_args == [name for name in folders if name != "inputs"]


def test_numeric_options_are_passed_to_job(run, spark):
    with patch("dockline.cli.analysis.analyse_model", autospec=True) as mock_job:
        run("analyse", warehouse="w", model="m", output="o", false_alarm_cost=40)
    mock_job.assert_called_once_with(
        spark, "w", "m", "o", ErrorCosts(false_alarm=40, missed_late=150)
    )


def test_expected_errors_print_message_and_exit_nonzero(run, tmp_path):
    assert "No warehouse was found" in run("audit", status=1, warehouse=tmp_path)
    assert "Nothing has been published" in run("show", status=1, folder=tmp_path)
    assert "kpi_summary" in run("query", status=1, name="nothing", inputs=tmp_path)


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    stdout = capsys.readouterr().out
    assert all(command.__name__.replace("_", "-") in stdout for command in cli.COMMANDS)
