"""Decision threshold tuning. A line is predicted late when its score is at or above the cutoff."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from dockline.functions.arithmetic import share_or_zero
from dockline.functions.expressions import comma_separated, named_columns
from dockline.functions.risk import (
    DEFAULT_COSTS,
    DEFAULT_CUTOFF,
    ErrorCosts,
    meets_cutoff,
)
from dockline.operators.evaluation import F1, PRECISION, RECALL


def cutoff_grid(start_pct: int, end_pct: int, step_pct: int) -> tuple[Decimal, ...]:
    """Return evenly spaced cutoffs as exact decimals, including both endpoints."""
    return tuple(
        Decimal(pct).scaleb(-2) for pct in range(start_pct, end_pct + 1, step_pct)
    )


FINE_GRID = cutoff_grid(20, 80, 2)
TABLE_GRID = cutoff_grid(30, 70, 5)
SUMMARY_GRID = cutoff_grid(30, 70, 10)

METRIC_COLUMNS = ("precision", "recall", "f1")
CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")

_COST_SORT_KEY = "struct(total_cost, threshold)"
_DEFAULT_CUTOFF_COST = (
    f"min_by(total_cost, struct(abs(threshold - {DEFAULT_CUTOFF}), threshold))"
)


def sweep_cutoffs(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    grid: Sequence[Decimal] = FINE_GRID,
    costs: ErrorCosts = DEFAULT_COSTS,
) -> DataFrame:
    """Compute precision, recall, F1, confusion counts and misclassification cost at each ``threshold`` in the grid.

    Lines are pre-aggregated by the highest cutoff they reach, so only the counts are exploded across the grid.
    """
    when_clauses = " ".join(
        f"WHEN {meets_cutoff(cutoff)} THEN {cutoff}"
        for cutoff in sorted(grid, reverse=True)
    )
    confusion_cells = {
        "tp": (1, "true"),
        "fp": (0, "true"),
        "fn": (1, "false"),
        "tn": (0, "false"),
    }
    count_exprs = {
        name: f"sum(if(is_late = {label} AND (reached >= threshold) = {prediction}, lines, 0))"
        for name, (label, prediction) in confusion_cells.items()
    }
    return (
        scored_df.groupBy(
            *group_cols,
            "is_late",
            *named_columns(reached=f"CASE {when_clauses} ELSE -1 END"),
        )
        .agg(*named_columns(lines="count(*)"))
        .select(
            "*",
            *named_columns(
                threshold=f"explode(CAST(array({comma_separated(grid)}) AS array<decimal(3,2)>))"
            ),
        )
        .groupBy(*group_cols, "threshold")
        .agg(*named_columns(**count_exprs))
        .select(
            *group_cols,
            "threshold",
            *named_columns(precision=PRECISION, recall=RECALL, f1=F1),
            *CONFUSION_COLUMNS,
            *named_columns(total_cost=costs.total()),
        )
    )


def alert_table(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return precision, recall, F1 and the predicted-late count for cutoffs from 0.30 to 0.70 in steps of 0.05."""
    return sweep_cutoffs(scored_df, group_cols, TABLE_GRID).selectExpr(
        *group_cols, "threshold", *METRIC_COLUMNS, "tp + fp AS predicted_late"
    )


def summarize_sweep(sweep_df: DataFrame) -> DataFrame:
    """Reduce ``sweep_cutoffs`` output to metrics and cost for cutoffs from 0.30 to 0.70 in steps of 0.10."""
    return sweep_df.filter(f"threshold IN ({comma_separated(SUMMARY_GRID)})").drop(
        *CONFUSION_COLUMNS
    )


def select_min_cost_cutoff(sweep_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's minimum-cost row and its saving over the default cutoff. Ties go to the lowest cutoff."""
    value_cols = comma_separated(
        name for name in sweep_df.columns if name not in group_cols
    )
    return (
        sweep_df.groupBy(*group_cols)
        .agg(
            *named_columns(
                best=f"min_by(struct({value_cols}), {_COST_SORT_KEY})",
                default_cost=_DEFAULT_CUTOFF_COST,
            )
        )
        .selectExpr(
            *group_cols,
            "best.*",
            "default_cost",
            "default_cost - best.total_cost AS saving",
        )
        .select(
            "*",
            *named_columns(saving_pct=share_or_zero("100 * saving", "default_cost")),
        )
    )


def compare_to_flag_all_baseline(
    best_df: DataFrame, group_cols: Sequence[str], costs: ErrorCosts = DEFAULT_COSTS
) -> DataFrame:
    """Compare ``select_min_cost_cutoff`` output with the baseline cost of expediting every line."""
    return best_df.selectExpr(
        *group_cols,
        "tp + fp + fn + tn AS lines",
        "threshold",
        "total_cost",
        "tp + fp AS flagged_lines",
        "default_cost",
        f"{costs.false_alarm} * (fp + tn) AS flag_all_cost",
    )


def with_savings(sweep_df: DataFrame) -> DataFrame:
    """Add ``saving`` relative to the default cutoff and ``is_cheapest`` to one model's ``sweep_cutoffs`` output."""
    return sweep_df.select(
        "*",
        *named_columns(
            saving=f"{_DEFAULT_CUTOFF_COST} OVER () - total_cost",
            is_cheapest=f"min_by(threshold, {_COST_SORT_KEY}) OVER () = threshold",
        ),
    )
