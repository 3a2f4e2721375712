"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

The ratios (Wang and Manning, 2012) measure how much more likely an n-gram is in toxic text. Scaling by them
lets a regularised logistic regression favour discriminative n-grams and ignore the rest. Counts are normalised
per thousand characters, so scores depend on n-gram density rather than document length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockline.llm.byte_arrays import row_ranges, slice_batches
from dockline.llm.documents import TEXT, select_texts
from dockline.llm.ngrams import BLOCK_CHARS, NUM_BUCKETS, count_ngrams
from dockline.llm.workers import Batches, map_batches, ship_library
from dockline.operators.joins import union_all
from dockline.session import materialize

CUTOFF = 0.5
# Added to every text's length so that a single word can't dominate the n-gram rates of a very short text.
PADDING_CHARS = 200
EXAMPLES_PER_TASK = 2_000
BATCH_BYTES = BLOCK_CHARS // 2


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. ``max_examples`` caps the number of labelled documents used.

    Sampling is stratified by class and uses a hash of the document id. Up to half of the sample is reserved for
    the minority class, so an imbalanced corpus still yields enough toxic examples.
    """

    sizes: range = range(3, 8)
    max_features: int = 4_096
    max_examples: int = 20_000
    penalty: float = 1e-3
    max_iterations: int = 40


@dataclass(frozen=True, eq=False)
class NgramFeatures:
    """The hash buckets selected as features and their log-count ratios."""

    sizes: range
    buckets: np.ndarray
    ratios: np.ndarray

    def numbering(self) -> np.ndarray:
        """Return a lookup array from hash bucket to feature index, with -1 for unselected buckets."""
        bucket_to_feature = np.full(
            NUM_BUCKETS, -1, np.min_scalar_type(-len(self.buckets) - 1)
        )
        bucket_to_feature[self.buckets] = np.arange(len(self.buckets))
        return bucket_to_feature

    def of(
        self, batch: pa.Array, bucket_to_feature: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extract sparse features from the texts as (row indices, feature indices, values)."""
        ngrams = count_ngrams(batch, self.sizes, bucket_to_feature)
        rates = (
            1000 * ngrams.counts / (ngrams.text_lengths[ngrams.rows] + PADDING_CHARS)
        )
        return ngrams.rows, ngrams.features, rates * self.ratios[ngrams.features]


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A fitted classifier. Its size depends on the number of features, not the size of the corpus."""

    features: NgramFeatures
    weights: np.ndarray
    intercept: float

    def scores(self, batch: pa.Array, bucket_to_feature: np.ndarray) -> np.ndarray:
        """Return the probability that each text is toxic."""
        margins = np.full(len(batch), self.intercept)
        for start, stop in row_ranges(pc.binary_length(batch).to_numpy(), BATCH_BYTES):
            row_indices, feature_indices, values = self.features.of(
                batch[start:stop], bucket_to_feature
            )
            margins[start:stop] += np.bincount(
                row_indices, values * self.weights[feature_indices], stop - start
            )
        return (1 + np.tanh(margins / 2)) / 2


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: Training = Training()
) -> ToxicityModel:
    """Fit a classifier on the full text of documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Labels with a null id or value are ignored, and conflicting labels resolve to toxic. Null text is treated
    as empty. If either class is missing, every text gets the same score: the smoothed toxic class prior.
    """
    sampled_labels, oversampling = _sample_labels(labels, config.max_examples)
    n_partitions = max(math.ceil(sampled_labels.count() / EXAMPLES_PER_TASK), 1)
    # Broadcast the labels (at most max_examples rows) so that only the training examples are shuffled.
    examples = materialize(
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .repartition(n_partitions)
    )
    n_clean, n_toxic = examples.selectExpr(
        "count_if(toxic = 0)", "count_if(toxic = 1)"
    ).first()
    features = _select_ngram_features(examples, config)
    if not len(features.buckets):
        return ToxicityModel(
            features,
            np.empty(0),
            math.log((n_toxic + 0.5) / (n_clean + 1) / oversampling),
        )
    lr_model = LogisticRegression(
        labelCol="toxic",
        regParam=config.penalty,
        maxIter=config.max_iterations,
        standardization=False,
        tol=1e-4,
    ).fit(_materialize_vectors(examples, features))
    # Apply prior correction: stratified sampling shifts only the intercept, by a known amount (King and Zeng, 2001).
    return ToxicityModel(
        features,
        lr_model.coefficients.toArray(),
        lr_model.intercept - math.log(oversampling),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5) for each input row.

    The full text is scored. Null or empty text has no n-grams and gets the model's base rate. Null and
    duplicate ids are passed through, and other columns are ignored.
    """
    scored = docs.select("doc_id", _score_column(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUTOFF).cast("int"))


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, cutoff: float = CUTOFF
) -> DataFrame:
    """Keep rows that score below ``cutoff``, with all columns unchanged. Does not shuffle."""
    return docs.where(_score_column(docs, model) < cutoff)


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    ship_library(docs.sparkSession)

    def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bucket_to_feature = model.features.numbering()
        return (pa.array(model.scores(batch, bucket_to_feature)) for batch in batches)

    return F.arrow_udf(predict_toxicity, "double")(F.expr(TEXT))


def _sample_labels(labels: DataFrame, limit: int) -> tuple[DataFrame, float]:
    """Return a stratified sample of at most ``limit`` labels and the ratio of toxic to clean sampling rates."""
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS toxic").where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    n_clean, n_toxic = doc_labels.selectExpr(
        "count_if(toxic = 0)", "count_if(toxic = 1)"
    ).first()
    toxic_quota = min(n_toxic, max(limit // 2, limit - n_clean))
    clean_quota = min(n_clean, limit - toxic_quota)
    class_samples = (
        doc_labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(quota)
        for label, quota in enumerate((clean_quota, toxic_quota))
    )
    oversampling = (
        (toxic_quota / n_toxic) / (clean_quota / n_clean)
        if clean_quota and toxic_quota
        else 1.0
    )
    return materialize(union_all(class_samples)), oversampling


def _select_ngram_features(examples: DataFrame, config: Training) -> NgramFeatures:
    """Select the hash buckets most significantly associated with the label, ranked by the G statistic."""
    partial_counts = map_batches(
        examples,
        partial(_count_document_frequencies, config.sizes),
        "bucket long, clean long, toxic long",
    )
    counts = materialize(
        partial_counts.groupBy("bucket").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    clean_total, toxic_total = counts.selectExpr("sum(clean)", "sum(toxic)").first()
    if not (clean_total and toxic_total):
        return NgramFeatures(config.sizes, np.empty(0, np.int64), np.empty(0))
    toxic_share = toxic_total / (clean_total + toxic_total)
    # Smooth each log ratio towards zero with two pseudocounts, split in proportion to the class totals.
    log_ratio = F.log(
        (F.col("toxic") / toxic_share + 2) / (F.col("clean") / (1 - toxic_share) + 2)
    )
    g_score = sum(
        F.expr(
            f"if({name} = 0, 0, {name} * ln({name} / ((clean + toxic) * {expected_share}D)))"
        )
        for name, expected_share in (("toxic", toxic_share), ("clean", 1 - toxic_share))
    )
    top_features = (
        counts.orderBy(g_score.desc(), "bucket")
        .limit(config.max_features)
        .select("bucket", log_ratio)
        .collect()
    )
    buckets, ratios = map(np.array, zip(*top_features))
    return NgramFeatures(config.sizes, buckets, ratios)


def _count_document_frequencies(sizes: range, batches: Batches) -> Batches:
    """Count the clean and toxic examples in this partition that contain each hash bucket."""
    counts = np.zeros((2, NUM_BUCKETS), np.int64)
    for batch in slice_batches(batches, "text", BATCH_BYTES):
        ngrams = count_ngrams(batch["text"], sizes)
        np.add.at(
            counts.reshape(-1),
            batch["toxic"].to_numpy()[ngrams.rows] * NUM_BUCKETS + ngrams.features,
            1,
        )
    nonzero_buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {
            "bucket": nonzero_buckets,
            "clean": counts[0, nonzero_buckets],
            "toxic": counts[1, nonzero_buckets],
        }
    )


def _materialize_vectors(examples: DataFrame, features: NgramFeatures) -> DataFrame:
    """Convert the examples to sparse vectors, materialized because the solver makes multiple passes."""
    n_features = len(features.buckets)
    schema = StructType().add("toxic", "integer").add("features", VectorUDT())

    def featurize(batches: Batches) -> Batches:
        bucket_to_feature = features.numbering()
        for batch in slice_batches(batches, "text", BATCH_BYTES):
            row_indices, feature_indices, values = features.of(
                batch["text"], bucket_to_feature
            )
            offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
            # MLlib's serialized representation of a sparse vector.
            vector_fields = {
                "type": np.zeros(len(batch), np.int8),
                "size": np.full(len(batch), n_features, np.int32),
                "indices": pa.ListArray.from_arrays(offsets, feature_indices),
                "values": pa.ListArray.from_arrays(offsets, values),
            }
            vectors = pa.record_batch(vector_fields).to_struct_array()
            yield pa.record_batch({"toxic": batch["toxic"], "features": vectors}).cast(
                to_arrow_schema(schema)
            )

    return materialize(map_batches(examples, featurize, schema))
