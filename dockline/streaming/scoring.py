"""Score what-if order scenarios as they are submitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dockline.operators.predictions import predict_scenarios
from dockline.operators.scenarios import Choices
from dockline.plans.reporting import DashboardSource
from dockline.plans.scoring import PREDICTIONS
from dockline.plans.training import load_model
from dockline.session import cached
from dockline.sources.releases import Draft
from dockline.streaming.batches import publish_batches
from dockline.tasks import ship_library


def score_scenario_stream(
    scenarios_df: DataFrame,
    source: DashboardSource,
    model_dir: str,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append one row per scenario to ``predictions``, using the model and value lists loaded at startup.

    A retry may arrive at any time, so scored IDs are kept in the state store indefinitely for deduplication.
    """
    model = load_model(source.spark, model_dir).pipeline
    choices = Choices.of(source.value_lists())
    # Ship the library up front. If shipped inside a batch, it would be deleted with that batch's scratch space.
    ship_library(source.spark)

    def score_batch(batch_df: DataFrame, draft: Draft) -> None:
        with cached(batch_df) as unscored_df:
            draft.append(PREDICTIONS, predict_scenarios(unscored_df, choices, model))

    return publish_batches(
        scenarios_df.dropDuplicates(["scenario_id"]), output_dir, score_batch, every
    )
