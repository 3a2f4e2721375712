"""Experiments that refit the models: feature ablation, yearly backtesting and cross-validation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.errors import MissingClassError
from dockline.functions import risk
from dockline.functions.expressions import comma_separated, named_columns, quoted
from dockline.operators.classifiers import (
    TrainingSet,
    fit_logistic,
    prepare_training_set,
    with_probability,
)
from dockline.operators.evaluation import confusion_counts
from dockline.operators.features import FEATURES
from dockline.operators.holdout import choose_holdout
from dockline.operators.joins import union_all
from dockline.operators.roc import roc_auc
from dockline.session import run_concurrently

FitFunction = Callable[[TrainingSet], PipelineModel]

ENGINEERED_FEATURES = ("is_international", "order_quarter", "order_item_discount")
REDUCED_FEATURE_SETS = {
    "without_engineered": tuple(
        name for name in FEATURES if name not in ENGINEERED_FEATURES
    ),
    "mode_and_promise": ("shipping_mode_name", "days_for_shipping_scheduled"),
}


def ablation(
    usable_df: DataFrame,
    reduced_sets: Mapping[str, Sequence[str]] = REDUCED_FEATURE_SETS,
) -> DataFrame:
    """Compute the test AUC for the full feature set and each reduced set, using the same split."""
    feature_sets = {"all": FEATURES, **reduced_sets}
    holdout = choose_holdout(usable_df)

    def score_feature_set(name: str) -> DataFrame:
        scores_df = _fit_and_score(
            holdout.train(usable_df), holdout.test(usable_df), feature_sets[name]
        )
        return scores_df.select(
            "*",
            *named_columns(
                feature_set=f"'{name}'", feature_count=str(len(feature_sets[name]))
            ),
        )

    scores_df = union_all(
        run_concurrently(
            usable_df.sparkSession, score_feature_set, feature_sets
        ).values()
    )
    group_cols = ["feature_set", "feature_count", "train_rows"]
    return roc_auc(scores_df, group_cols).select(
        *group_cols,
        *named_columns(
            test_rows="late_lines + other_lines",
            roc_auc="roc_auc",
            auc_loss="max(if(feature_set = 'all', roc_auc, NULL)) OVER () - roc_auc",
        ),
    )


def backtest(
    usable_df: DataFrame,
    cutoff: Decimal = risk.RECOMMENDED_CUTOFF,
    costs: risk.ErrorCosts = risk.DEFAULT_COSTS,
) -> DataFrame:
    """Compute the AUC and error cost for each ``order_year``, training only on earlier years.

    A year is skipped unless its training data contains both classes.
    """
    years = (
        usable_df.groupBy("order_year")
        .agg(*named_columns(lowest="min(is_late)", highest="max(is_late)"))
        .collect()
    )
    test_years, classes_seen = [], set()
    for year, *classes in sorted(years):
        if len(classes_seen) == 2:
            test_years.append(year)
        classes_seen.update(classes)

    def score_year(year: int) -> DataFrame:
        scores_df = _fit_and_score(
            usable_df.filter(f"order_year < {year}"),
            usable_df.filter(f"order_year = {year}"),
            FEATURES,
        )
        return scores_df.select("*", *named_columns(test_year=str(year)))

    spark = usable_df.sparkSession
    empty_df = spark.createDataFrame(
        [], "test_year int, train_rows bigint, is_late int, p_late double"
    ).limit(0)
    scores_df = union_all(
        [empty_df, *run_concurrently(spark, score_year, test_years).values()]
    )
    return roc_auc(
        scores_df,
        ["test_year", "train_rows"],
        **confusion_counts(risk.meets_cutoff(cutoff)),
    ).select(
        "test_year",
        "train_rows",
        *named_columns(test_rows="late_lines + other_lines", late_rows="late_lines"),
        "roc_auc",
        "tp",
        "fp",
        "fn",
        "tn",
        *named_columns(total_cost=costs.total()),
    )


def cross_validation(
    usable_df: DataFrame, candidates: Mapping[str, FitFunction], folds: int = 3
) -> DataFrame:
    """Compute the out-of-fold AUC per candidate and fold. Folds are assigned by ``order_id``, so no order is split.

    ``is_best`` marks the candidate with the highest ``mean_auc``. Ties go to the candidate listed first.
    """
    fold_col = F.expr(f"int(pmod(order_id, {folds}))")
    if usable_df.select(fold_col, "is_late").distinct().count() < 2 * folds:
        raise MissingClassError(
            f"Cross-validation needs late and not-late lines in each of its {folds} folds."
        )
    spark = usable_df.sparkSession
    training_sets = run_concurrently(
        spark,
        lambda fold: prepare_training_set(usable_df.filter(fold_col != fold)),
        range(folds),
    )

    def score_fold(trial: tuple[str, int]) -> DataFrame:
        name, fold = trial
        scored_df = with_probability(
            usable_df.filter(fold_col == fold), candidates[name](training_sets[fold])
        )
        trial_cols = named_columns(
            candidate=quoted(name),
            fold=str(fold),
            train_rows=f"{training_sets[fold].rows}L",
        )
        return scored_df.select(*trial_cols, "is_late", "p_late")

    scores_df = union_all(
        run_concurrently(spark, score_fold, product(candidates, range(folds))).values()
    )
    group_cols = ["candidate", "fold", "train_rows"]
    candidate_window = "PARTITION BY candidate ORDER BY fold ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    auc_df = roc_auc(scores_df, group_cols).select(
        *group_cols,
        *named_columns(test_rows="late_lines + other_lines", late_rows="late_lines"),
        "roc_auc",
        *named_columns(mean_auc=f"avg(roc_auc) OVER ({candidate_window})"),
    )
    rank_order = f"mean_auc DESC, array_position(array({comma_separated(map(quoted, candidates))}), candidate)"
    return auc_df.select(
        "*", *named_columns(is_best=f"rank() OVER (ORDER BY {rank_order}) = 1")
    )


def _fit_and_score(
    train_df: DataFrame, test_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    training_set = prepare_training_set(train_df, features)
    scored_df = with_probability(test_df, fit_logistic(training_set))
    return scored_df.select(
        "is_late", "p_late", *named_columns(train_rows=f"{training_set.rows}L")
    )
