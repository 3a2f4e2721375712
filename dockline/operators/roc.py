"""Compute the area under the ROC curve (AUC) per group, for any number of scored rows.

AUC is the fraction of (late, not-late) line pairs in which the late line scores higher, with ties
counting as half. The pairs are never materialized. Instead, each score band stores its positive count
(``late_lines``), negative count (``other_lines``) and Mann-Whitney U statistic (``wins``). Adjacent bands
are merged by summing these, then adding one to U for each pair of a positive and a lower-band negative.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockline.functions.expressions import comma_separated, named_columns
from dockline.operators.joins import Lookup, join_lookups
from dockline.session import materialize
from dockline.tasks import Batches, map_batches

ROWS_PER_BAND = 500_000
_SAMPLES_PER_BAND = 100

_CLASS_COUNTS = {
    "late_lines": "count_if(is_late = 1)",
    "other_lines": "count_if(is_late = 0)",
}
_PAIR_COUNT = "(double(late_lines) * other_lines)"
_AUC = f"try_divide(wins, {_PAIR_COUNT})"

# Merge individual scores into narrow log-scale bands, then merge those into wide bands. Anywhere in
# [0, 1], each merge, including the final one, has a fan-in of at most about two million.
_WIDER_BANDS = (f"floor(nvl(ln(band), -1000) * {2**32})", "shiftright(band, 21)")


def roc_auc(
    scored_df: DataFrame, group_cols: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Return the class counts and exact AUC per group. The AUC is null if either class is empty.

    Equal scores are aggregated before the shuffle and bands are merged in stages of bounded size, so
    tied or clustered scores don't cause skew. ``extra_aggs`` are additional sums computed in the same pass.
    """
    stats_df = _aggregate_by_band(scored_df, group_cols, "p_late", extra_aggs)
    for wider_band in _WIDER_BANDS:
        banded_df = stats_df.select("*", *named_columns(wider_band=wider_band))
        stats_df = _merge_band_stats(
            banded_df, [*group_cols, "wider_band"], extra_aggs
        ).withColumnRenamed("wider_band", "band")
    return _merge_band_stats(stats_df, group_cols, extra_aggs).select(
        *group_cols, *_CLASS_COUNTS, *named_columns(roc_auc=_AUC), *extra_aggs
    )


def approx_roc_auc(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    tolerance: float = 0.005,
    bins: int = 2**16,
) -> DataFrame:
    """Return the class counts and the AUC to within ``tolerance``, using one histogram per group.

    Different scores in the same bin count as ties, so the error is at most half the fraction of such
    pairs. Groups whose error bound exceeds ``tolerance`` fall back to the exact computation.
    """
    pairs_in_bin = "double({late_lines}) * {other_lines}".format_map(_CLASS_COUNTS)
    extra_aggs = {"false_ties": f"if(min(p_late) < max(p_late), {pairs_in_bin}, 0)"}
    merged_df = _merge_band_stats(
        _aggregate_by_band(
            scored_df, group_cols, f"floor(p_late * {bins})", extra_aggs
        ),
        group_cols,
        extra_aggs,
    )
    estimate_cols = named_columns(
        approx_auc=_AUC, is_close=f"false_ties / 2 <= {tolerance}D * {_PAIR_COUNT}"
    )
    estimates_df = materialize(
        merged_df.select(*group_cols, *_CLASS_COUNTS, *estimate_cols)
    )

    accepted_df = estimates_df.filter("is_close").drop("is_close")
    fallback_keys_df = estimates_df.filter("NOT is_close").select(*group_cols)
    if fallback_keys_df.isEmpty():
        return accepted_df
    fallback_df = join_lookups(
        scored_df,
        [Lookup(fallback_keys_df, group_cols, "inner", nulls_match=True)],
        row_id=comma_separated(scored_df.columns),
    )
    return accepted_df.unionByName(
        roc_auc(fallback_df, group_cols).withColumnRenamed("roc_auc", "approx_auc")
    )


def roc_auc_per_variant(scored_df: DataFrame) -> DataFrame:
    """Compute the exact AUC for each index (``variant``) of the ``scores`` array column.

    Scores are shuffled as packed arrays rather than one per row. Each variant is split at its own quantiles into bands
    of about ``ROWS_PER_BAND`` rows. The cut points come from a sample; they balance the tasks but don't affect the AUC.
    """
    scored_df = materialize(scored_df.select("is_late", "scores"))
    row_count = scored_df.count()
    num_bands = max(math.ceil(row_count / ROWS_PER_BAND), 1)
    cuts = {}
    if num_bands > 1:
        sample_df = scored_df.sample(
            min(_SAMPLES_PER_BAND * num_bands / row_count, 1.0), seed=0
        )
        quantiles = F.percentile_approx(
            "score",
            [band / num_bands for band in range(1, num_bands)],
            max(10 * num_bands, 10_000),
        )
        exploded_df = sample_df.selectExpr("posexplode(scores) AS (variant, score)")
        cuts = dict(exploded_df.groupBy("variant").agg(quantiles).collect())
    packed_df = map_batches(
        scored_df,
        partial(_pack_score_counts, cuts),
        "variant int, band int, scores array<double>, late array<int>, other array<int>",
    )
    stats_df = packed_df.groupBy("variant", "band").applyInArrow(
        _aggregate_packed_counts,
        "variant int, band int, late_lines bigint, other_lines bigint, wins double",
    )
    return _merge_band_stats(stats_df, ["variant"], ()).select(
        "variant", *_CLASS_COUNTS, *named_columns(roc_auc=_AUC)
    )


def _pack_score_counts(
    cuts: Mapping[int, Sequence[float]], batches: Batches
) -> Batches:
    """Yield arrays of distinct scores and their class counts, with one row per batch, variant and band."""
    for batch in filter(len, batches):
        labels = batch["is_late"].to_numpy(zero_copy_only=False)
        for variant, variant_scores in enumerate(
            batch["scores"].flatten().to_numpy().reshape(len(batch), -1).T
        ):
            scores, late, other = _sum_counts_by_score(
                variant_scores, labels == 1, labels == 0
            )
            offsets = np.r_[
                0, np.searchsorted(scores, cuts.get(variant, [])), len(scores)
            ].astype(np.int32)
            arrays = {
                "scores": scores,
                "late": late.astype(np.int32),
                "other": other.astype(np.int32),
            }
            band_ids = np.arange(len(offsets) - 1, dtype=np.int32)
            packed_cols = {
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in arrays.items()
            }
            key_cols = {"variant": np.full_like(band_ids, variant), "band": band_ids}
            yield pa.record_batch(key_cols | packed_cols).filter(np.diff(offsets) > 0)


def _aggregate_packed_counts(packs: pa.Table) -> pa.Table:
    """Compute the class counts and U statistic for one band of one variant."""
    columns = (
        packs[name].combine_chunks().flatten().to_numpy()
        for name in ("scores", "late", "other")
    )
    _, late, other = _sum_counts_by_score(*columns)
    u_statistic = (late * (other.cumsum() - other / 2)).sum()
    key_cols = {name: packs[name][:1] for name in ("variant", "band")}
    return pa.table(
        key_cols
        | {
            "late_lines": [int(late.sum())],
            "other_lines": [int(other.sum())],
            "wins": [u_statistic],
        }
    )


def _sum_counts_by_score(
    scores: np.ndarray, late: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct scores in ascending order, with the sums of ``late`` and ``other`` for each."""
    distinct_scores, inverse_indices = np.unique(scores, return_inverse=True)
    return (
        distinct_scores,
        np.bincount(inverse_indices, late),
        np.bincount(inverse_indices, other),
    )


def _aggregate_by_band(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    band: str,
    extra_aggs: dict[str, str],
) -> DataFrame:
    """Compute the class counts and U statistic per score ``band``, treating all pairs within a band as ties."""
    counts_df = scored_df.groupBy(*group_cols, *named_columns(band=band)).agg(
        *named_columns(**_CLASS_COUNTS, **extra_aggs)
    )
    return counts_df.select("*", *named_columns(wins=f"{_PAIR_COUNT} / 2"))


def _merge_band_stats(
    stats_df: DataFrame, group_cols: Sequence[str], extra_cols: Iterable[str]
) -> DataFrame:
    """Merge per-band statistics into one row per group."""
    lower_bands_window = (
        Window.partitionBy(*group_cols)
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sum_exprs = {name: f"sum({name})" for name in (*_CLASS_COUNTS, *extra_cols)}
    return (
        stats_df.withColumn(
            "others_below", F.sum("other_lines").over(lower_bands_window)
        )
        .groupBy(*group_cols)
        .agg(
            *named_columns(
                **sum_exprs,
                wins="sum(wins + double(late_lines) * nvl(others_below, 0))",
            )
        )
    )
