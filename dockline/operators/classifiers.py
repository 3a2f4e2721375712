"""Logistic regression and gradient-boosted tree classifiers for late delivery, trained with balanced class weights."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from dockline.errors import MissingClassError
from dockline.functions.expressions import named_columns
from dockline.operators.encoding import FEATURES_COLUMN, Encoder, fit_encoder
from dockline.operators.features import FEATURES
from dockline.operators.holdout import SEED
from dockline.operators.scorers import with_scores
from dockline.session import checkpointed

# Training makes hundreds of passes, so partitions should be neither tiny nor too large to cache. Each level of
# each tree shuffles statistics between all tasks, so that cost is quadratic in the number of partitions.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 1_000_000
TARGET_PARTITIONS = 12

# Hold out 10% of the training rows for early stopping. This sample is independent of the train/test split.
IS_VALIDATION = f"(pmod(hash({SEED}, order_item_id), 10) = 0)"


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for the gradient-boosted trees.

    Training stops after ``patience`` consecutive rounds without a lower validation loss and keeps the best round.
    Each level of each tree scans the training data, so larger datasets are downsampled to about ``max_rows`` rows
    by ID hash, at the same rate for both classes. All rows are still scored and evaluated.
    """

    max_rounds: int = 250
    learning_rate: float = 0.08
    max_depth: int = 7
    min_leaf_rows: int = 20
    max_bins: int = 255
    patience: int = 10
    max_rows: int = 500_000

    def budgets(self, row_count: int) -> Iterator[int]:
        """Yield increasing round limits to try. They affect training time but never the result.

        MLlib can't resume training. More rows per leaf support more trees, so large datasets, where a
        restart is most expensive, get ``max_rounds`` on the first attempt.
        """
        round_limit = max(
            math.ceil(8 * math.sqrt(row_count / 2**self.max_depth)), 2 * self.patience
        )
        # Near max_rounds, a lower limit saves too little to justify the risk of retraining.
        while round_limit < 0.75 * self.max_rounds:
            yield round_limit
            round_limit *= 2
        yield self.max_rounds


DEFAULT_BOOSTING = Boosting()


@dataclass(frozen=True)
class TrainingSet:
    """Reusable training data with its fitted encoder, total row count and late row count."""

    encoder: Encoder
    lines: DataFrame
    rows: int
    late: int

    @property
    def vectors(self) -> DataFrame:
        """Feature vectors for all rows, materialized in a scratch table, with class weights added.

        Row order only affects floating-point rounding, so large datasets are shuffled only if partitions are too big.
        """
        is_small = self.rows <= TARGET_PARTITIONS * MIN_ROWS_PER_TASK
        lines = (
            _repartition_deterministically(self.lines, self.rows)
            if is_small
            else self.lines
        )
        vectors_df = self._weighted(
            self.encoder.stored_vectors(lines, ["order_item_id", "is_late"])
        )
        if vectors_df.rdd.getNumPartitions() * MAX_ROWS_PER_TASK < self.rows:
            return _repartition_deterministically(vectors_df, self.rows)
        return vectors_df.coalesce(_num_partitions(self.rows))

    def draw(self, max_rows: int) -> DataFrame:
        """Return weighted feature vectors, downsampled by ID hash to about ``max_rows`` rows if there are more."""
        lines = self.lines
        # Spark can't push a filter below VectorAssembler, so sample first to avoid shuffling and encoding every row.
        if self.rows > max_rows:
            lines = lines.filter(
                f"pmod(xxhash64('fit', {SEED}, order_item_id), {self.rows}) < {max_rows}"
            )
        return self._weighted(
            self.encoder.pipeline.transform(
                _repartition_deterministically(lines, min(self.rows, max_rows))
            )
        )

    def _weighted(self, encoded_df: DataFrame) -> DataFrame:
        return encoded_df.select(
            "order_item_id",
            FEATURES_COLUMN,
            *named_columns(
                label="double(is_late)",
                weight=f"{self.rows} / (2D * if(is_late = 1, {self.late}, {self.rows - self.late}))",
                is_validation=IS_VALIDATION,
            ),
        )

    def model_with(self, classifier: Model) -> PipelineModel:
        """Append a fitted ``classifier`` to the preprocessing stages so the model accepts raw features."""
        return PipelineModel([*self.encoder.pipeline.stages, classifier])


def prepare_training_set(
    train_df: DataFrame, features: Sequence[str] = FEATURES
) -> TrainingSet:
    """Compute scaling parameters, category levels and class weights from ``train_df`` only."""
    row_count, late_count = train_df.selectExpr(
        "count(*)", "count_if(is_late = 1)"
    ).first()
    if late_count in (0, row_count):
        raise MissingClassError(
            f"Training needs late and not-late lines, but {late_count} of {row_count} rows are late."
        )
    return TrainingSet(fit_encoder(train_df, features), train_df, row_count, late_count)


def _num_partitions(row_count: int) -> int:
    return max(
        min(math.ceil(row_count / MIN_ROWS_PER_TASK), TARGET_PARTITIONS),
        math.ceil(row_count / MAX_ROWS_PER_TASK),
    )


def _repartition_deterministically(train_df: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort by ID for reproducibility, since trees sample split candidates from each partition."""
    return train_df.repartition(
        _num_partitions(row_count), "order_item_id"
    ).sortWithinPartitions("order_item_id")


def fit_logistic(examples: TrainingSet, max_iterations: int = 2000) -> PipelineModel:
    """Fit a logistic regression that minimizes total weighted log loss plus half the sum of squared coefficients."""
    # MLlib averages the loss instead of summing it, so the equivalent L2 penalty is 1 / rows.
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / examples.rows,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-8,
    )
    return examples.model_with(estimator.fit(examples.vectors))


@dataclass(frozen=True)
class BoostingRun:
    """The untruncated ensemble, its training data, the validation losses up to early stopping, and the best round."""

    trees: GBTClassificationModel
    fitted: DataFrame
    validation_losses: Sequence[float | None]
    best_round: int


def boost(examples: TrainingSet, boosting: Boosting = DEFAULT_BOOSTING) -> BoostingRun:
    """Train gradient-boosted trees on log loss until early stopping or ``max_rounds``.

    If a tiny dataset leaves the training or validation split empty, train on all rows without early stopping.
    """
    sample_df = checkpointed(examples.draw(boosting.max_rows))
    train_df = sample_df.filter("NOT is_validation")
    validation_df = sample_df.filter("is_validation")
    estimator = GBTClassifier(
        weightCol="weight",
        stepSize=boosting.learning_rate,
        maxDepth=boosting.max_depth,
        minInstancesPerNode=boosting.min_leaf_rows,
        maxBins=boosting.max_bins,
        seed=SEED,
    )
    if train_df.isEmpty() or validation_df.isEmpty():
        rounds = boosting.max_rounds
        return BoostingRun(
            estimator.setMaxIter(rounds).fit(sample_df),
            sample_df,
            [None] * rounds,
            rounds,
        )
    for round_limit in boosting.budgets(min(examples.rows, boosting.max_rows)):
        trees = estimator.setMaxIter(round_limit).fit(train_df)
        losses = _log_losses(trees, validation_df)
        best_round = _best_round(losses, boosting.patience)
        if best_round + boosting.patience <= round_limit:
            break
    return BoostingRun(
        trees, train_df, losses[: best_round + boosting.patience], best_round
    )


def fit_boosted_trees(
    examples: TrainingSet, boosting: Boosting = DEFAULT_BOOSTING
) -> PipelineModel:
    """Fit gradient-boosted trees and truncate the ensemble at the best round."""
    run = boost(examples, boosting)
    return examples.model_with(
        _truncate_ensemble(examples.lines.sparkSession, run.trees, run.best_round)
    )


def _best_round(losses: Sequence[float], patience: int) -> int:
    """Return the 1-based round with the lowest loss, stopping after ``patience`` rounds without improvement."""
    best_round = 1
    for round_number, loss in enumerate(losses, 1):
        if round_number <= best_round + patience and loss < losses[best_round - 1]:
            best_round = round_number
    return best_round


def _log_losses(trees: GBTClassificationModel, df: DataFrame) -> list[float]:
    """Return the weighted log loss after each round. MLlib reports deviance, which is twice the log loss."""
    return [deviance / 2 for deviance in trees.evaluateEachIteration(df)]


def _truncate_ensemble(
    spark: SparkSession, trees: GBTClassificationModel, count: int
) -> GBTClassificationModel:
    """Keep the first ``count`` trees, using a public constructor that MLlib only exposes on the JVM."""
    java_model = trees._java_obj
    java_class = getattr(
        spark._jvm, "org.apache.spark.ml.classification.GBTClassificationModel"
    )
    truncated = GBTClassificationModel(
        java_class(
            trees.uid, java_model.trees()[:count], java_model.treeWeights()[:count]
        )
    )
    return trees._copyValues(truncated)


def with_probability(
    df: DataFrame, model: PipelineModel, name: str = "p_late"
) -> DataFrame:
    """Add the probability of late delivery to rows that have all the model's features."""
    if isinstance(model.stages[-1], GBTClassificationModel):
        return with_scores(df, model, name)
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(name)
    )


def coefficient_table(examples: TrainingSet, model: PipelineModel) -> DataFrame:
    """Return the support, coefficient and odds ratio of each term in a logistic regression ``model``."""
    lr_model = model.stages[-1]
    terms = [*examples.encoder.slot_names, "intercept"]
    coefficients = [*lr_model.coefficients.toArray().tolist(), lr_model.intercept]
    table = pa.table(
        {
            "term": terms,
            "support": [
                examples.encoder.levels.get(term, examples.rows) for term in terms
            ],
            "coefficient": coefficients,
        }
    )
    return examples.lines.sparkSession.createDataFrame(table).select(
        "*", *named_columns(odds_ratio="exp(coefficient)")
    )


def loss_curve(run: BoostingRun) -> DataFrame:
    """Return the weighted training and validation log loss for each round up to early stopping."""
    rounds = range(1, len(run.validation_losses) + 1)
    curve = {
        "round": pa.array(rounds, pa.int32()),
        "train_loss": _log_losses(run.trees, run.fitted)[: len(rounds)],
        "validation_loss": pa.array(run.validation_losses, pa.float64()),
        "is_best": [round_number == run.best_round for round_number in rounds],
    }
    return run.fitted.sparkSession.createDataFrame(pa.table(curve))
