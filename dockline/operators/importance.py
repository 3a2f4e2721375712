"""Permutation importance: the drop in a model's AUC when one feature is permuted across rows."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from dockline.functions.expressions import comma_separated, named_columns, quoted
from dockline.operators.holdout import SEED
from dockline.operators.ordering import with_row_number, with_rank
from dockline.operators.roc import roc_auc_per_variant
from dockline.operators.scorers import INPUTS_COLUMN, Scorer, scorer_of, with_inputs
from dockline.tasks import Batches, map_batches

MAX_ROWS_PER_TASK = 100_000
ROWS_PER_BLOCK = 1000


def permutation_importance(
    test_df: DataFrame,
    model: PipelineModel,
    repeats: int = 5,
    top_n: int = 12,
    seed: int = SEED,
) -> DataFrame:
    """Return the ``top_n`` features by mean AUC drop over ``repeats`` permutations of all ``test_df`` rows."""
    auc_df = _with_variant_labels(
        roc_auc_per_variant(_score_variants(test_df, model, repeats, seed)),
        model,
        repeats,
    )
    auc_drops_df = auc_df.select(
        "feature",
        *named_columns(
            test_rows="late_lines + other_lines",
            auc_drop="max(if(feature IS NULL, roc_auc, NULL)) OVER () - roc_auc",
        ),
    )
    summary_df = (
        auc_drops_df.filter("feature IS NOT NULL")
        .groupBy("feature")
        .agg(
            *named_columns(
                importance_mean="avg(auc_drop)",
                importance_std="stddev_pop(auc_drop)",
                test_rows="max(test_rows)",
            )
        )
    )
    return with_rank(summary_df, [F.desc("importance_mean"), "feature"]).filter(
        f"position <= {top_n}"
    )


def shuffled_scores(
    test_df: DataFrame, model: PipelineModel, repeats: int, seed: int
) -> DataFrame:
    """Return the scores used by ``permutation_importance``, one per row.

    Each line is scored per ``feature`` and ``repeat``, with that feature's value taken from ``donor_id``.
    Those three columns are null for the unpermuted baseline score.
    """
    scores_df = _score_variants(test_df, model, repeats, seed).selectExpr(
        "*", "posexplode(scores) AS (variant, p_late)"
    )
    return _with_variant_labels(scores_df, model, repeats).selectExpr(
        "feature",
        "repeat",
        "order_item_id",
        "get(donor_ids, repeat) AS donor_id",
        "is_late",
        "p_late",
    )


def _with_variant_labels(
    variants_df: DataFrame, model: PipelineModel, repeats: int
) -> DataFrame:
    """Decode each ``variant`` into ``feature`` and ``repeat`` columns. Variant 0 is the unpermuted baseline."""
    features = comma_separated(map(quoted, scorer_of(model).features))
    index_expr = "(nullif(variant, 0) - 1)"
    return variants_df.select(
        "*",
        *named_columns(
            feature=f"get(array({features}), int({index_expr} DIV {repeats}))",
            repeat=f"{index_expr} % {repeats}",
        ),
    )


def _score_variants(
    test_df: DataFrame, model: PipelineModel, repeats: int, seed: int
) -> DataFrame:
    """Return each row's ``donor_ids`` and ``scores``, ordered with the baseline first, then by feature and repeat.

    Rows are encoded once, and a feature is permuted by swapping its encoded value.
    """
    scorer = scorer_of(model)
    lines_df = test_df.selectExpr(
        "bigint(order_item_id)", "int(is_late)", *scorer.features
    )
    indexed_df = with_row_number(
        lines_df, [F.expr(f"xxhash64('seat', {seed}, order_item_id)")], "seat", after=-1
    )
    inputs_df = with_inputs(indexed_df, model).select(
        "seat", "order_item_id", "is_late", INPUTS_COLUMN
    )
    schema = "order_item_id bigint, is_late int, donor_ids array<bigint>, scores array<double>"
    return _group_with_donors(inputs_df, scorer, repeats, seed).applyInArrow(
        lambda block: _score_block(scorer, block), schema
    )


def _group_with_donors(
    indexed_df: DataFrame, scorer: Scorer, repeats: int, seed: int
) -> GroupedData:
    """Group randomly ordered rows with their donors, chosen by random circular shifts of the row index (``seat``).

    Each repeat permutes the whole dataset, at a total cost of one sort and one shuffle into equal-sized blocks (``arc``).
    A shift keeps adjacent rows together, so they are shuffled as packed arrays rather than as individual rows.
    """
    row_count = indexed_df.count()
    rng = random.Random(seed)
    shifts = [0, *(rng.randrange(1, max(row_count, 2)) for _ in range(repeats))]
    schema = "arc bigint, move int, seats array<bigint>, ids array<bigint>, labels array<int>, codes array<double>"
    packed_df = map_batches(
        indexed_df, partial(_pack_shifted_rows, scorer, shifts, row_count), schema
    )
    # Each group is scored many times, so set the partition count explicitly rather than by shuffle size.
    partitions = max(
        int(indexed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(row_count / MAX_ROWS_PER_TASK),
    )
    return packed_df.repartition(partitions, "arc").groupBy("arc")


def _pack_shifted_rows(
    scorer: Scorer, turns: Sequence[int], seats: int, batches: Batches
) -> Batches:
    """Shift the row indices by each offset in ``turns``, modulo the row count ``seats``.

    Consecutive rows in the same target block are packed into arrays of shifted indices, ids, labels and encoded features.
    """
    for batch in filter(len, batches):
        codes = scorer.encode(batch[INPUTS_COLUMN])
        for shift_id, shift in enumerate(turns):
            shifted_indices = (batch["seat"].to_numpy() + shift) % seats
            block_ids = shifted_indices // ROWS_PER_BLOCK
            offsets = np.r_[
                0, np.flatnonzero(np.diff(block_ids)) + 1, len(batch)
            ].astype(np.int32)
            key_cols = {
                "arc": block_ids[offsets[:-1]],
                "move": np.full_like(offsets[:-1], shift_id),
            }
            flat_cols = {
                "seats": shifted_indices,
                "ids": batch["order_item_id"],
                "labels": batch["is_late"],
            }
            packed_cols = {
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in flat_cols.items()
            }
            packed_cols["codes"] = pa.ListArray.from_arrays(
                offsets * codes.shape[1], codes.ravel()
            )
            yield pa.record_batch(key_cols | packed_cols)


def _score_block(scorer: Scorer, block: pa.Table) -> pa.Table:
    """Score one block. Each row index has its original, unshifted row followed by one donor row per repeat."""
    flat_cols = (
        block[name].combine_chunks().flatten()
        for name in ("seats", "ids", "labels", "codes")
    )
    shifted_indices, ids, labels, codes = flat_cols
    shift_ids = (
        block["move"].to_numpy().repeat(block["seats"].combine_chunks().value_lengths())
    )
    sort_order = np.lexsort([shift_ids, shifted_indices.to_numpy()]).reshape(
        -1, shift_ids.max() + 1
    )
    original_indices = sort_order[:, 0]
    donor_indices = sort_order[:, 1:]
    codes = codes.to_numpy().reshape(len(shifted_indices), -1)
    return pa.table(
        {
            "order_item_id": ids.take(original_indices),
            "is_late": labels.take(original_indices),
            "donor_ids": pa.ListArray.from_arrays(
                _to_list_array(donor_indices).offsets, ids.take(donor_indices.ravel())
            ),
            "scores": _to_list_array(
                scorer.probabilities_with_swaps(
                    codes[original_indices], codes[donor_indices]
                )
            ),
        }
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
