"""Build the model's feature vector: standardized numeric features followed by one-hot encoded categorical features."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from dockline.errors import DocklineError
from dockline.functions.expressions import comma_separated, named_columns, quoted
from dockline.operators.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    fill_unknown,
)
from dockline.operators.joins import Lookup, join_lookups
from dockline.operators.ordering import with_row_number, with_rank
from dockline.session import materialize

FEATURES_COLUMN = "features"
# A model holds one coefficient per level in memory. Above this limit, fail fast instead of running out of memory.
MAX_LEVELS = 1_000_000


class Scale(NamedTuple):
    """A numeric feature's mean and population standard deviation. Constant features use a deviation of 1."""

    mean: float
    deviation: float

    def applied_to(self, feature: str) -> str:
        """Return a SQL expression that standardizes ``feature``."""
        return f"(double({feature}) - ({self.mean!r}D)) / {self.deviation!r}D"


def fit_scales(
    df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> dict[str, Scale]:
    """Compute each numeric feature's ``Scale`` in one pass. MLlib's StandardScaler would divide by n - 1, not n."""
    stats_exprs = {
        name: f"struct(avg(double({name})), stddev_pop(double({name})), double(min({name})), double(max({name})))"
        for name in features
    }
    # Rounding error can give a constant feature a tiny nonzero deviation, so detect constants by min == max.
    return {
        name: (
            Scale(min_value or 0.0, 1.0)
            if min_value == max_value
            else Scale(mean, stddev)
        )
        for name, (mean, stddev, min_value, max_value) in zip(
            features, df.agg(*named_columns(**stats_exprs)).first()
        )
    }


def scale_features(df: DataFrame, scales: dict[str, Scale]) -> DataFrame:
    """Replace the numeric feature columns with their standardized values."""
    return df.withColumns(
        {name: F.expr(scale.applied_to(name)) for name, scale in scales.items()}
    )


def fit_levels(
    df: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Return each distinct ``value`` of each categorical ``feature``, with its row count as ``support``."""
    values_df = df.unpivot([], list(features), "feature", "value")
    return values_df.groupBy("feature", "value").agg(*named_columns(support="count(*)"))


@dataclass(frozen=True)
class Encoder:
    """Fitted preprocessing: scaling parameters and row counts per level, keyed by "feature=value" in slot order."""

    scales: dict[str, Scale]
    levels: dict[str, int]

    @property
    def slot_names(self) -> list[str]:
        """The name of each slot in the feature vector."""
        return [*self.scales, *self.levels]

    @cached_property
    def pipeline(self) -> PipelineModel:
        """The MLlib pipeline that adds ``FEATURES_COLUMN``. Unseen levels are encoded as all zeros."""
        categorical_features = dict.fromkeys(
            level.partition("=")[0] for level in self.levels
        )
        scaled_exprs = {
            f"{name}_scaled": scale.applied_to(name)
            for name, scale in self.scales.items()
        }
        level_exprs = comma_separated(
            f"concat('{name}=', {name})" for name in categorical_features
        )
        projection = comma_separated(
            [
                *(f"{expr} AS {name}" for name, expr in scaled_exprs.items()),
                f"array({level_exprs}) AS levels",
            ]
        )
        # A single CountVectorizerModel encodes all categorical features in one step, three times
        # as fast as a StringIndexer and OneHotEncoder per feature.
        return PipelineModel(
            [
                SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__"),
                CountVectorizerModel.from_vocabulary(
                    list(self.levels), inputCol="levels", outputCol="indicators"
                ),
                VectorAssembler(
                    inputCols=[*scaled_exprs, "indicators"], outputCol=FEATURES_COLUMN
                ),
            ]
        )

    def stored_vectors(
        self, df: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Materialize ``passthrough_cols`` and the same ``FEATURES_COLUMN`` as ``pipeline`` in a scratch table.

        MLlib's stages deserialize and reserialize every row twice, so this builds sparse vectors directly in their
        Parquet representation with SQL expressions. The levels are broadcast, as they are in the MLlib stages.
        """
        entries, slots_by_feature = {}, defaultdict(dict)
        for slot, (name, scale) in enumerate(self.scales.items()):
            error_message = quoted(
                f"A row without a number for {name} can't be encoded."
            )
            entries[str(slot)] = (
                f"coalesce({scale.applied_to(name)}, raise_error({error_message}))"
            )
        for slot, level in enumerate(self.levels, len(self.scales)):
            feature, _, value = level.partition("=")
            slots_by_feature[feature][value] = slot
        for name, slots in slots_by_feature.items():
            lookup_table = pa.table(
                {
                    f"{name}_level": list(slots),
                    f"{name}_slot": pa.array(slots.values(), pa.int32()),
                }
            )
            join_condition = F.expr(f"make_valid_utf8({name}) = {name}_level")
            df = df.join(
                F.broadcast(df.sparkSession.createDataFrame(lookup_table)),
                join_condition,
                "left",
            )
            entries[f"nvl({name}_slot, {min(slots.values())})"] = (
                f"double({name}_slot IS NOT NULL)"
            )
        vector_expr = (
            f"struct(0Y AS type, {len(self.slot_names)} AS size, "
            f"array({comma_separated(entries)}) AS indices, array({comma_separated(entries.values())}) AS values)"
        )
        encoded_df = df.select(
            *passthrough_cols, F.expr(vector_expr).alias(FEATURES_COLUMN)
        )
        return materialize(
            encoded_df,
            StructType(
                [*encoded_df.schema[:-1], StructField(FEATURES_COLUMN, VectorUDT())]
            ),
        )


def fit_encoder(df: DataFrame, features: Sequence[str] = FEATURES) -> Encoder:
    """Fit scaling parameters and category levels on valid rows. Each feature's levels are sorted by code point."""
    levels = fit_levels(
        df, [name for name in CATEGORICAL_FEATURES if name in features]
    ).take(MAX_LEVELS + 1)
    if len(levels) > MAX_LEVELS:
        raise DocklineError(
            f"The categorical features take over {MAX_LEVELS} values; one of them holds free text."
        )
    levels.sort(
        key=lambda level: (CATEGORICAL_FEATURES.index(level.feature), level.value)
    )
    scales = fit_scales(df, [name for name in NUMERIC_FEATURES if name in features])
    return Encoder(
        scales, {f"{feature}={value}": support for feature, value, support in levels}
    )


def indicator_slots(df: DataFrame, id_col: str, levels_df: DataFrame) -> DataFrame:
    """Return the 0-based one-hot index (``slot``) and cardinality (``width``) per row and categorical feature.

    ``slot`` is null for values missing from ``levels_df``, the levels seen in training.
    """
    ranked_df = with_rank(levels_df, ["value"], within=["feature"])
    slots_df = materialize(
        ranked_df.selectExpr("feature", "value", "position - 1 AS slot")
    )
    cardinalities = dict(slots_df.groupBy("feature").count().collect())
    entries = comma_separated(
        f"'{name}', {name}, {cardinalities.get(name, 0)}"
        for name in CATEGORICAL_FEATURES
    )
    values_df = fill_unknown(df).selectExpr(
        id_col,
        f"stack({len(CATEGORICAL_FEATURES)}, {entries}) AS (feature, value, width)",
    )
    return join_lookups(values_df, [Lookup(slots_df, ["feature", "value"])], id_col)


def vector_slots(valid_df: DataFrame) -> DataFrame:
    """Return each line's feature vector in long format: one row per numeric slot and per active one-hot slot.

    Scales and levels are fitted on the same rows. The levels stay in a DataFrame, so there is no cardinality limit.
    """
    feature_order = F.expr(
        f"array_position(array({comma_separated(map(quoted, CATEGORICAL_FEATURES))}), feature)"
    )
    levels_df = with_row_number(
        fit_levels(valid_df),
        [feature_order, "value"],
        "slot",
        after=len(NUMERIC_FEATURES) - 1,
    )
    slots_df = levels_df.selectExpr(
        "concat(feature, '=', value) AS slot_name", "int(slot) AS slot"
    )
    level_exprs = comma_separated(
        f"concat('{name}=', {name})" for name in CATEGORICAL_FEATURES
    )
    indicators_df = valid_df.selectExpr(
        "order_item_id", f"explode(array({level_exprs})) AS slot_name", "1D AS value"
    )
    entries = comma_separated(
        f"{slot}, '{name}', {scale.applied_to(name)}"
        for slot, (name, scale) in enumerate(fit_scales(valid_df).items())
    )
    numeric_df = valid_df.selectExpr(
        "order_item_id",
        f"stack({len(NUMERIC_FEATURES)}, {entries}) AS (slot, slot_name, value)",
    )
    long_df = numeric_df.unionByName(
        join_lookups(indicators_df, [Lookup(slots_df, ["slot_name"])], "order_item_id")
    )
    return long_df.withColumn(
        "vector_size", F.lit(len(NUMERIC_FEATURES) + levels_df.count())
    )


def feature_slots(model: PipelineModel) -> dict[str, range]:
    """Map each raw feature to its range of vector indices. ``model`` must start with an ``Encoder``'s stages."""
    _, vectorizer, assembler, *_ = model.stages
    slot_features = [
        column.removesuffix("_scaled") for column in assembler.getInputCols()[:-1]
    ]
    slot_features += [level.partition("=")[0] for level in vectorizer.vocabulary]
    slot_counts = Counter(slot_features)
    bounds = pairwise(accumulate(slot_counts.values(), initial=0))
    return {
        feature: range(start, stop)
        for feature, (start, stop) in zip(slot_counts, bounds)
    }
