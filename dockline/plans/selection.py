"""Select the serving classifier by cross-validation or by comparing a challenger with the incumbent."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import replace
from functools import partial
from typing import Any, NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.functions import risk
from dockline.functions.expressions import named_columns, quoted
from dockline.operators import classifiers, experiments
from dockline.operators.classifiers import DEFAULT_BOOSTING, Boosting
from dockline.operators.evaluation import confusion_counts
from dockline.operators.features import (
    FEATURES,
    IS_USABLE,
    labelled_lines,
    usable_lines,
)
from dockline.operators.holdout import TEST_SHARE
from dockline.operators.joins import union_all
from dockline.operators.ordering import with_row_number, with_rank
from dockline.operators.roc import roc_auc
from dockline.plans.increments import LINE_CHANGES, merge_corrections
from dockline.plans.training import (
    MODEL,
    Candidates,
    fit_candidates,
    load_model,
    save_winner,
)
from dockline.session import materialize, create_scratch_folder
from dockline.sources.releases import Release, current_release
from dockline.sources.warehouse import clone_warehouse, open_warehouse

CROSS_VALIDATION = "cross_validation"
PROMOTION = "promotion"
TREE_DEPTHS = (3, 7)

log = logging.getLogger(__name__)


class ChallengerRun(NamedTuple):
    """Candidate classifiers fitted after merging a feed, and the holdout rows (``trial``) excluded from training."""

    candidates: Candidates
    trial: DataFrame


def select_model(
    spark: SparkSession,
    warehouse_dir: str,
    model_dir: str,
    boosting: Boosting = DEFAULT_BOOSTING,
) -> Release:
    """Cross-validate the logistic model and trees of each depth, then refit the best on all usable lines and publish it.

    Results are written to the ``cross_validation`` table. No test set is held out for ``analyse_model``.
    """
    candidates = {"logistic": classifiers.fit_logistic}
    for depth in TREE_DEPTHS:
        config = replace(boosting, max_depth=depth)
        candidates[f"trees_depth_{depth}"] = partial(
            classifiers.fit_boosted_trees, boosting=config
        )
    usable = materialize(
        usable_lines(open_warehouse(spark, warehouse_dir), (*FEATURES, "order_id"))
    )

    draft = current_release(spark, model_dir).draft(keep=False)
    draft.write(CROSS_VALIDATION, experiments.cross_validation(usable, candidates))
    best_candidate = draft.read(CROSS_VALIDATION).filter("is_best").first().candidate
    training_set = classifiers.prepare_training_set(usable)
    candidates[best_candidate](training_set).save(draft.reserve(MODEL))
    return draft.publish(winner=best_candidate, train_rows=training_set.rows)


def prepare_challenge(
    feed: DataFrame, warehouse_dir: str, boosting: Boosting = DEFAULT_BOOSTING
) -> ChallengerRun:
    """Merge the feed into a warehouse clone and fit candidates, holding out the latest 20% of usable new lines.

    This does not depend on the incumbent, so it can run while that model is still being trained.
    """
    spark = feed.sparkSession
    merged = merge_corrections(
        feed,
        clone_warehouse(
            spark, warehouse_dir, create_scratch_folder(spark)
        ).release.folder,
    )
    labelled = materialize(labelled_lines(merged, (*FEATURES, "order_day")))
    holdout = _select_recent_holdout(
        labelled.filter(IS_USABLE),
        merged.release.read(LINE_CHANGES).filter("action = 'inserted'"),
    )
    return ChallengerRun(
        fit_candidates(labelled.join(holdout, "order_item_id", "left_anti"), boosting),
        holdout,
    )


def promote_if_better(
    feed: DataFrame,
    warehouse_dir: str,
    model_dir: str,
    boosting: Boosting = DEFAULT_BOOSTING,
    prepared: ChallengerRun | None = None,
) -> Release:
    """Train a challenger with the feed merged in, and promote it only if its AUC exceeds the incumbent's.

    Both are evaluated on the latest 20% of the feed's usable new lines, which neither was trained on. The
    ``promotion`` table records the metrics and the decision. The warehouse is not modified. The incumbent serves
    until the single publish at the end, so an interrupted run never leaves ``model_dir`` without a model.

    Pass ``prepared`` to reuse the result of ``prepare_challenge`` for the same feed and warehouse.
    """
    incumbent = load_model(feed.sparkSession, model_dir)
    draft = incumbent.release.draft(keep=False)
    candidates, holdout = prepared or prepare_challenge(feed, warehouse_dir, boosting)
    metadata = save_winner(draft, candidates)
    challenger = PipelineModel.load(*draft.paths(MODEL))
    results = union_all(
        [
            _evaluate_on_holdout(
                "incumbent", incumbent.pipeline, incumbent.release.notes, holdout
            ),
            _evaluate_on_holdout("challenger", challenger, metadata, holdout),
        ]
    )
    ranked = with_rank(results, [F.desc("roc_auc"), F.expr("role <> 'incumbent'")])
    comparison = materialize(
        ranked.selectExpr(*results.columns, "position = 1 AS is_serving")
    )

    serving_role = comparison.filter("is_serving").first().role
    if serving_role == "incumbent":
        draft = incumbent.release.draft()
        metadata = incumbent.release.notes
    draft.write(PROMOTION, comparison)
    log.info("The %s serves from %s", serving_role, model_dir)
    return draft.publish(**metadata)


def _select_recent_holdout(usable: DataFrame, inserted: DataFrame) -> DataFrame:
    new_lines = usable.join(inserted, "order_item_id", "left_semi")
    ranked = with_row_number(
        new_lines, [F.desc("order_day"), F.desc("order_item_id")], "recency"
    )
    return ranked.filter(F.col("recency") <= math.ceil(ranked.count() * TEST_SHARE))


def _evaluate_on_holdout(
    role: str, model: PipelineModel, metadata: Mapping[str, Any], holdout: DataFrame
) -> DataFrame:
    """Return one row of holdout metrics for a model, even if the holdout set is empty."""
    counts = confusion_counts(risk.meets_cutoff(risk.RECOMMENDED_CUTOFF))
    totals = {"trial_rows": "late_lines + other_lines", "late_rows": "late_lines"}
    return roc_auc(classifiers.with_probability(holdout, model), [], **counts).agg(
        *named_columns(
            role=quoted(role),
            model_name=quoted(metadata["winner"]),
            train_rows=f"{metadata['train_rows']}L",
        ),
        *named_columns(
            **{name: f"coalesce(sum({total}), 0)" for name, total in totals.items()},
            roc_auc="max(roc_auc)",
        ),
        *named_columns(
            **{name: f"coalesce(sum({name}), 0)" for name in ("tp", "fp", "fn", "tn")}
        ),
    )
