"""PII detection and redaction using strict formats plus loose candidates classified by boosted trees.

High-recall patterns generate overlapping candidate spans. The trees score each from its format and context, the
score is calibrated, and a per-kind threshold selects what to redact. The fitted trees are compiled to a SQL
expression, so detection and redaction take a single pass over the texts, in the JVM and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.errors import MissingClassError
from dockline.functions.expressions import comma_separated, named_columns, evaluate_once
from dockline.llm import boosting, spans
from dockline.llm.documents import select_texts
from dockline.llm.expressions import let
from dockline.llm.pii_formats import CANDIDATE_PATTERNS, KINDS, STRICT_FORMATS, features
from dockline.session import materialize

# Share of examples, in tenths, used to train the trees. The rest are held out for calibration.
TRAIN_SPLIT_TENTHS = 7


@dataclass(frozen=True)
class Training:
    """Training settings. ``max_candidates`` caps the number of labelled candidates, which are sampled by hash.

    Each kind's threshold is the lowest probability of at least 0.5 that achieves ``precision`` on the held-out set.
    """

    trees: int = 12
    depth: int = 6
    max_candidates: int = 50_000
    precision: float = 0.95


@dataclass(frozen=True)
class PiiModel:
    """A fitted model: SQL for the calibrated probability given an array named ``features``, and per-kind thresholds."""

    probability: str = field(repr=False)
    thresholds: Mapping[str, float]


def fit_pii(annotated: DataFrame, config: Training = Training()) -> PiiModel:
    """Fit a model on rows of ``text`` and ``spans`` (kind, start, stop) that annotate all PII in the text.

    A candidate is labelled positive if its overlap with an annotated span of the same kind covers at least 80% of each.
    Null text has no candidates, and null spans mean no annotations. Both splits must contain both classes.
    """
    candidates = annotated.select(
        "text",
        "spans",
        *named_columns(
            candidate=f"explode({spans.find_all_matches('text', CANDIDATE_PATTERNS)})"
        ),
    )
    overlap_length = (
        "least(marked.stop, candidate.stop) - greatest(marked.start, candidate.start)"
    )
    max_length = (
        "greatest(marked.stop - marked.start, candidate.stop - candidate.start)"
    )
    is_match = (
        f"marked.kind = candidate.kind AND 5 * ({overlap_length}) >= 4 * {max_length}"
    )
    labelled = candidates.select(
        "candidate.kind",
        *named_columns(
            features=features("candidate"),
            label=f"double(exists(spans, marked -> {is_match}) IS TRUE)",
            fitted=f"pmod(xxhash64(text), 10) < {TRAIN_SPLIT_TENTHS}",
            draw="xxhash64(text, candidate)",
        ),
    )
    examples = materialize(labelled.orderBy("draw").limit(config.max_candidates))
    if examples.select("fitted", "label").distinct().count() < 4:
        raise MissingClassError(
            "Fitting needs more annotated texts, with both personal and harmless candidates."
        )
    trees = boosting.fit_trees(examples.filter("fitted"), config.trees, config.depth)
    held_out = materialize(boosting.with_margins(examples.filter("NOT fitted"), trees))
    calibration = boosting.fit_calibration(held_out)
    scored = held_out.withColumn(
        "probability", F.expr(calibration.probability("margin"))
    )
    return PiiModel(
        calibration.probability(boosting.margin_sql(trees)),
        _fit_thresholds(scored, config.precision),
    )


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return ``doc_id``, ``strict`` (strict-format matches) and ``spans`` (all PII spans) for each input row.

    Spans are (kind, start, stop), sorted by start and then by kind, and may overlap. Null or empty text has no spans.
    IDs are passed through even if null or duplicated, and extra columns are ignored.
    """
    strict_spans = spans.sort_spans(
        spans.find_all_matches("text", STRICT_FORMATS), KINDS
    )
    with_strict_spans = select_texts(docs).select(
        "doc_id", "text", *named_columns(strict=evaluate_once(strict_spans))
    )
    predicted_spans = spans.sort_spans(_filter_candidates_sql(model), KINDS)
    return with_strict_spans.select(
        "doc_id",
        "strict",
        *named_columns(
            spans=spans.sort_spans(f"concat(strict, {predicted_spans})", KINDS)
        ),
    )


def redact_pii(
    docs: DataFrame, model: PiiModel, placeholder: str = "[PII]"
) -> DataFrame:
    """Return all rows with each PII span replaced by ``placeholder``. Null texts and other columns are unchanged."""
    pii_spans = f"concat({spans.find_all_matches('text', STRICT_FORMATS)}, {_filter_candidates_sql(model)})"
    return docs.withColumn(
        "text", F.expr(spans.replace_spans("text", pii_spans, placeholder))
    )


def _filter_candidates_sql(model: PiiModel) -> str:
    thresholds = comma_separated(
        f"'{kind}', {model.thresholds[kind]}D" for kind in KINDS
    )
    probability = let(model.probability, features=features("candidate"))
    candidates = spans.find_all_matches("text", CANDIDATE_PATTERNS)
    return f"filter({candidates}, candidate -> {probability} >= map({thresholds})[candidate.kind])"


def _fit_thresholds(scored: DataFrame, precision: float) -> dict[str, float]:
    """Fit per-kind thresholds. A kind that never reaches ``precision`` gets 1.01, so only its strict format applies."""
    threshold_sweep = scored.withColumn(
        "percent", F.expr("explode(sequence(50, 99))")
    ).filter("100 * probability >= percent")
    valid_thresholds = (
        threshold_sweep.groupBy("kind", "percent")
        .agg(F.avg("label").alias("precision"))
        .filter(f"precision >= {precision}")
    )
    min_percent_by_kind = dict(
        valid_thresholds.groupBy("kind").agg(F.min("percent")).collect()
    )
    return {kind: min_percent_by_kind.get(kind, 101) / 100 for kind in KINDS}
