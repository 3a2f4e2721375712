"""JSON report summarizing the model comparison and the selected champion."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame

from dockline.operators import evaluation, score_log
from dockline.sources import files
from dockline.sources.releases import Draft, Release, current_release
from dockline.sources.warehouse import open_warehouse

REPORT = "report"
COMPARISON = "comparison"


def compare_logged_models(
    logged_scores: DataFrame, warehouse_dir: str, report_dir: str
) -> Release:
    """Evaluate every model in a score log against actual delivery outcomes and overwrite the report."""
    outcomes = score_log.get_delivery_outcomes(
        open_warehouse(logged_scores.sparkSession, warehouse_dir)["fact_orders"]
    )
    labelled_scores = score_log.with_outcomes(
        score_log.current_scores(logged_scores), outcomes
    )
    metrics = evaluation.evaluate_scores(labelled_scores, ["model_name"]).select(
        "model_name", "lines", "roc_auc", "f1"
    )

    draft = current_release(logged_scores.sparkSession, report_dir).draft(keep=False)
    draft.write(COMPARISON, evaluation.with_champion_flag(metrics))
    write_model_report(draft, draft.read(COMPARISON), "is_champion")
    return draft.publish()


def write_model_report(
    draft: Draft, comparison: DataFrame, champion_column: str, **details: Any
) -> str | None:
    """Write a report from ``comparison`` (one row per model) and return the name flagged by ``champion_column``."""
    model_rows = comparison.selectExpr(
        "model_name",
        "round(roc_auc, 4) AS roc_auc",
        "round(f1, 4) AS f1",
        champion_column,
    ).collect()
    champion = next(
        (row.model_name for row in model_rows if row[champion_column]), None
    )
    report = {
        "models": {
            row.model_name: {"roc_auc": row.roc_auc, "f1": row.f1} for row in model_rows
        },
        "champion": champion,
        **details,
        "written_at": datetime.now(UTC).isoformat(timespec="seconds"),
    }
    files.create_text(
        draft.spark, draft.reserve(REPORT, ".json"), json.dumps(report, indent=2)
    )
    return champion


def read_model_report(release: Release) -> dict[str, Any]:
    """The report of a training run or of ``compare_logged_models``."""
    return json.loads(files.read_text(release.spark, *release.paths(REPORT)))
