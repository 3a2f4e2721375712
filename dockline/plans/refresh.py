"""Entry point for the end-to-end pipeline: load, views, training, analysis and snapshot.

Each stage's release records a fingerprint of its input. Stages with unchanged input are skipped,
so a restart resumes at the first unfinished stage and new extracts cause all stages to rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockline.errors import MissingClassError
from dockline.functions.expressions import named_columns
from dockline.operators import features, kpis
from dockline.operators.classifiers import DEFAULT_BOOSTING, Boosting
from dockline.operators.joins import combine_single_rows
from dockline.plans.analysis import CHEAPEST_THRESHOLD, analyse_model
from dockline.plans.load import load_warehouse
from dockline.plans.reporting import export_snapshot, publish_views
from dockline.plans.training import METRICS, train_models, training_input
from dockline.sources.extracts import extracts_fingerprint
from dockline.sources.releases import Release, current_release
from dockline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """Outputs of a refresh. ``model`` and ``analysis`` are None if the training data was missing a class."""

    warehouse: Warehouse
    model: Release | None
    analysis: Release | None
    snapshot: Release

    def summary(self) -> DataFrame:
        """Return one row with the snapshot's headline KPIs, the training set size and the selected model."""
        row_counts = named_columns(
            training_rows="count(*)",
            international_rows="count_if(is_international = 1)",
        )
        null_model_columns = named_columns(
            best_model="CAST(NULL AS string)",
            roc_auc="CAST(NULL AS double)",
            cheapest_threshold="CAST(NULL AS decimal(3,2))",
        )
        usable = features.usable_lines(self.warehouse, features.NUMERIC_FEATURES)
        parts = [
            self.snapshot.read(kpis.SUMMARY.name),
            usable.agg(*row_counts, *null_model_columns),
        ]
        if self.model and self.analysis:
            parts.append(
                self.model.read(METRICS)
                .filter("is_best")
                .selectExpr("model_name AS best_model", "roc_auc")
            )
            parts.append(
                self.analysis.read(CHEAPEST_THRESHOLD).selectExpr(
                    "threshold AS cheapest_threshold"
                )
            )
        return combine_single_rows(parts)


def refresh_all(
    spark: SparkSession,
    extracts: str,
    output_dir: str,
    boosting: Boosting = DEFAULT_BOOSTING,
) -> RefreshResult:
    """Refresh the ``warehouse``, ``model``, ``analysis`` and ``snapshot`` outputs under ``output_dir``."""
    warehouse_dir = f"{output_dir}/warehouse"
    model_dir = f"{output_dir}/model"
    run_stage = partial(run_unless_current, spark)

    star = Warehouse(
        run_stage(
            load_warehouse,
            extracts,
            warehouse_dir,
            made_from=extracts_fingerprint(spark, extracts),
        )
    )
    publish_views(spark, warehouse_dir)

    try:
        train = partial(train_models, boosting=boosting)
        model = run_stage(
            train, warehouse_dir, model_dir, made_from=training_input(star, boosting)
        )
    except MissingClassError as error:
        log.warning("Going on without a model. %s", error)
        model = analysis = None
    else:
        analysis = run_stage(
            analyse_model,
            warehouse_dir,
            model_dir,
            f"{output_dir}/analysis",
            made_from=model.name,
        )

    snapshot = run_stage(
        export_snapshot,
        warehouse_dir,
        f"{output_dir}/snapshot",
        made_from=star.fingerprint(),
    )
    return RefreshResult(star, model, analysis, snapshot)


def run_unless_current(
    spark: SparkSession, job: Callable[..., object], *folders: str, made_from: str
) -> Release:
    """Run ``job(spark, *folders)`` unless the last folder's release already has the input fingerprint ``made_from``."""
    release = current_release(spark, folders[-1])
    if release.notes.get("made_from") == made_from:
        log.info("%s is up to date", release.folder)
        return release
    job(spark, *folders)
    return current_release(spark, folders[-1])
