"""An exact, stratified and deterministic train/test split that never sorts or shuffles the rows.

Each line's id is hashed, and the rows with the lowest hashes in each class form the test set.
Histograms of the hashes locate each class's threshold, after which the split is a simple
comparison that any job can reproduce.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from dockline.functions.expressions import named_columns

SEED = 42
TEST_SHARE = Fraction(1, 5)

_BITS_PER_PASS = 10


@dataclass(frozen=True)
class Holdout:
    """A train/test split defined by hash thresholds.

    ``last_test_draws`` holds the inclusive threshold for each class, indexed by ``is_late``,
    or None if the class has no test rows.
    """

    seed: int
    last_test_draws: list[int | None]

    @property
    def is_test(self) -> str:
        """SQL predicate that is true for labelled lines in the test set."""
        class_predicates = [
            f"(is_late = {label} AND {_sample_hash_expr(self.seed)} <= {threshold}L)"
            for label, threshold in enumerate(self.last_test_draws)
            if threshold is not None
        ]
        return f"({' OR '.join(class_predicates) or 'false'})"

    def assign(self, labelled_df: DataFrame) -> DataFrame:
        """Add a ``split`` column with the value 'train' or 'test'."""
        return labelled_df.select(
            "*", *named_columns(split=f"if({self.is_test}, 'test', 'train')")
        )

    def train(self, labelled_df: DataFrame) -> DataFrame:
        """Return the training rows."""
        return labelled_df.filter(f"NOT {self.is_test}")

    def test(self, labelled_df: DataFrame) -> DataFrame:
        """Return the test rows."""
        return labelled_df.filter(self.is_test)


def choose_holdout(
    labelled_df: DataFrame, test_share: Fraction = TEST_SHARE, seed: int = SEED
) -> Holdout:
    """Hold out ``test_share`` of the rows, rounded up and stratified by class.

    Each pass reads two columns and narrows the search range about a thousandfold. The hash is
    one-to-one on 64-bit ids, so there are no ties.
    """
    hashes_df = labelled_df.select(
        "is_late", *named_columns(draw=_sample_hash_expr(seed))
    )
    shift = 64 - _BITS_PER_PASS
    histograms = _collect_histograms(hashes_df, shift)
    target_ranks = _allocate_test_counts(
        [sum(histograms[label].values()) for label in (0, 1)], test_share
    )
    thresholds: list[int | None] = [None, None]
    while True:
        refine_predicates = []
        for label in (0, 1):
            if target_ranks[label]:
                bucket, target_ranks[label] = _find_bucket_for_rank(
                    histograms[label], target_ranks[label]
                )
                thresholds[label] = ((bucket + 1) << shift) - 1
                if target_ranks[label]:
                    refine_predicates.append(
                        f"(is_late = {label} AND shiftright(draw, {shift}) = {bucket}L)"
                    )
        if not refine_predicates or shift == 0:
            return Holdout(seed, thresholds)
        shift = max(shift - _BITS_PER_PASS, 0)
        histograms = _collect_histograms(
            hashes_df.filter(" OR ".join(refine_predicates)), shift
        )


def _sample_hash_expr(seed: int) -> str:
    return f"xxhash64({seed}, order_item_id)"


def _collect_histograms(hashes_df: DataFrame, shift: int) -> dict[int, dict[int, int]]:
    """Collect row counts by class and hash bucket. Each class has at most ``2 ** _BITS_PER_PASS`` buckets."""
    histograms = defaultdict(dict)
    for label, bucket, count in (
        hashes_df.groupBy(
            "is_late", *named_columns(bucket=f"shiftright(draw, {shift})")
        )
        .count()
        .collect()
    ):
        histograms[label][bucket] = count
    return histograms


def _allocate_test_counts(class_sizes: list[int], test_share: Fraction) -> list[int]:
    total_count = sum(class_sizes)
    test_count = math.ceil(total_count * test_share)
    late_count = (
        round(Fraction(test_count * class_sizes[1], total_count)) if total_count else 0
    )
    return [test_count - late_count, late_count]


def _find_bucket_for_rank(histogram: dict[int, int], rank: int) -> tuple[int, int]:
    """Return the bucket containing the ``rank``-th lowest hash and its rank within that bucket (0 if it is last)."""
    for bucket, count in sorted(histogram.items()):
        if rank <= count:
            return bucket, rank % count
        rank -= count
    raise ValueError("The rows changed while they were being split.")
