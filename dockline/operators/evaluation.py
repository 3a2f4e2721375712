"""Classification and calibration metrics for predicted probabilities.

Scored rows must have ``p_late`` in [0, 1] and the binary label ``is_late``. Metrics are computed
per ``group_cols`` group. Scores may come from a prediction log or directly from a model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.functions.arithmetic import share_or_zero
from dockline.functions.expressions import comma_separated, named_columns
from dockline.functions.risk import DEFAULT_CUTOFF
from dockline.operators.ordering import with_rank
from dockline.operators.roc import roc_auc

# Matches the classifier's own prediction of the more likely class, so a score of exactly 0.5 is not late.
PREDICTS_LATE = f"(p_late > {DEFAULT_CUTOFF}D)"


def _precision_recall_f1(
    hits: str, false_alarms: str, misses: str
) -> tuple[str, str, str]:
    """Return SQL expressions for one class's precision, recall and F1. Each is 0 when its denominator is 0."""
    return (
        share_or_zero(hits, f"{hits} + {false_alarms}"),
        share_or_zero(hits, f"{hits} + {misses}"),
        share_or_zero(f"2 * {hits}", f"2 * {hits} + {false_alarms} + {misses}"),
    )


PRECISION, RECALL, F1 = _precision_recall_f1(hits="tp", false_alarms="fp", misses="fn")


def confusion_counts(prediction_expr: str = PREDICTS_LATE) -> dict[str, str]:
    """Return SQL aggregate expressions for the four confusion matrix counts."""
    return {
        "tn": f"count_if(is_late = 0 AND NOT {prediction_expr})",
        "fp": f"count_if(is_late = 0 AND {prediction_expr})",
        "fn": f"count_if(is_late = 1 AND NOT {prediction_expr})",
        "tp": f"count_if(is_late = 1 AND {prediction_expr})",
    }


def confusion_matrix(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the confusion counts and the late class's F1 at the default cutoff."""
    return (
        scored_df.groupBy(*group_cols)
        .agg(*named_columns(**confusion_counts()))
        .select("*", *named_columns(f1=F1))
    )


def classification_report(
    confusion_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and macro and weighted averages."""
    late_count = "(tp + fn)"
    on_time_count = "(tn + fp)"
    total_count = "(tp + fn + tn + fp)"
    late_metrics = (PRECISION, RECALL, F1)
    on_time_metrics = _precision_recall_f1(hits="tn", false_alarms="fn", misses="fp")
    macro_avg = [
        f"({late} + {on_time}) / 2"
        for late, on_time in zip(late_metrics, on_time_metrics)
    ]
    weighted_avg = [
        f"({late} * {late_count} + {on_time} * {on_time_count}) / {total_count}"
        for late, on_time in zip(late_metrics, on_time_metrics)
    ]
    rows = [
        ("'on-time'", *on_time_metrics, on_time_count),
        ("'late'", *late_metrics, late_count),
        ("'accuracy'", *[f"(tp + tn) / {total_count}"] * 3, total_count),
        ("'macro avg'", *macro_avg, total_count),
        ("'weighted avg'", *weighted_avg, total_count),
    ]
    stack_args = comma_separated(cell for row in rows for cell in row)
    return confusion_df.selectExpr(
        *group_cols,
        f"stack({len(rows)}, {stack_args}) AS (label, precision, recall, f1, support)",
    )


def evaluate_scores(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the line count and ROC AUC, plus F1 and confusion counts at the default cutoff, in one pass."""
    count_exprs = confusion_counts()
    return roc_auc(scored_df, group_cols, **count_exprs).select(
        *group_cols,
        *named_columns(lines="late_lines + other_lines"),
        "roc_auc",
        *named_columns(f1=F1),
        *count_exprs,
    )


def with_champion_flag(metrics_df: DataFrame) -> DataFrame:
    """Flag the model with the highest AUC as champion, breaking ties by name. A null AUC is never flagged."""
    return with_rank(metrics_df, [F.desc("roc_auc"), "model_name"]).selectExpr(
        *metrics_df.columns, "position = 1 AND roc_auc IS NOT NULL AS is_champion"
    )


def calibration_summary(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the observed late rate, mean predicted probability, Brier score and ROC AUC."""
    total_count = "(late_lines + other_lines)"
    return roc_auc(
        scored_df,
        group_cols,
        scores="sum(p_late)",
        squared_errors="sum(pow(p_late - is_late, 2))",
    ).select(
        *group_cols,
        *named_columns(
            lines=total_count,
            late_share=f"late_lines / {total_count}",
            mean_score=f"scores / {total_count}",
            brier=f"squared_errors / {total_count}",
        ),
        "roc_auc",
    )
