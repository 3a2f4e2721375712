"""Fitted classifiers as arrays, so that a task scores a batch of rows at once.

A row is reduced to one code per raw feature, which holds all that the model needs to know of its value.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.errors import DocklineError
from dockline.functions.expressions import comma_separated
from dockline.operators.encoding import feature_slots
from dockline.tasks import ship_library

INPUTS_COLUMN = "model_inputs"

_WORD_BITS = 64
# Rows are scored in blocks whose leaf masks fit into a processor's cache.
_WORDS_PER_BLOCK = 2**14

# Up to this depth, a row's way down a tree fits into a byte. The blocks are again sized for a processor's cache.
_MAX_FULL_DEPTH = 8
_ROWS_PER_TRAVERSAL = 4096
_TREES_PER_TRAVERSAL = 32


class Scorer(ABC):
    """What a task needs of a model that begins with an ``Encoder``'s stages."""

    def __init__(self, features: Sequence[str], levels: Mapping[str, Sequence[str]]):
        self.features = list(features)
        self._levels = {
            name: pa.array(known, pa.string()) for name, known in levels.items()
        }

    def encode(self, inputs: pa.StructArray) -> np.ndarray:
        """The codes of a batch of ``INPUTS``, by row and feature."""
        codes = np.empty((len(inputs), len(self.features)))
        for number, (name, column) in enumerate(
            zip(self.features, inputs.flatten(), strict=True)
        ):
            if name in self._levels:
                column = pc.index_in(column, self._levels[name]).fill_null(
                    len(self._levels[name])
                )
            values = column.to_numpy(zero_copy_only=False)
            if np.isnan(values).any():
                raise DocklineError(
                    f"A row without a number for {name} can't be scored."
                )
            codes[:, number] = self._codes(name, values)
        return codes

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Each row's probability of late delivery. Equal codes give exactly equal results."""
        return _logistic(self._log_odds(codes))

    def probabilities_with_swaps(
        self, own: np.ndarray, donors: np.ndarray
    ) -> np.ndarray:
        """Per row: its own probability, then by feature and donor that with the donor's code for this feature.

        Most features take few values. A code that the row or an earlier donor has brought isn't scored again.
        """
        unchanged = self._log_odds(own)
        guests = np.concatenate([own[:, None], donors], axis=1).transpose(0, 2, 1)
        first_with_code = np.empty(guests.shape, np.intp)
        for guest in reversed(range(guests.shape[2])):
            first_with_code[guests == guests[:, :, guest, None]] = guest
        is_new = first_with_code == np.arange(guests.shape[2])
        log_odds = np.tile(unchanged[:, None, None], (1, *guests.shape[1:]))
        self._rescore(own, donors, is_new[:, :, 1:], log_odds[:, :, 1:])
        swapped = np.take_along_axis(log_odds, first_with_code[:, :, 1:], axis=2)
        return _logistic(np.column_stack([unchanged, swapped.reshape(len(own), -1)]))

    @abstractmethod
    def _codes(self, name: str, values: np.ndarray) -> np.ndarray:
        """The codes of a feature's scaled numbers, or of positions among its levels, all others coming last."""

    @abstractmethod
    def _log_odds(self, codes: np.ndarray) -> np.ndarray:
        """The log odds of lateness for each row."""

    @abstractmethod
    def _rescore(
        self,
        own: np.ndarray,
        donors: np.ndarray,
        wanted: np.ndarray,
        log_odds: np.ndarray,
    ) -> None:
        """Set ``log_odds[row, feature, donor]`` to that with the donor's code, at least where it is ``wanted``."""


class LinearScorer(Scorer):
    """A logistic model. A code is what the feature adds to the log odds."""

    def __init__(self, model: PipelineModel):
        slots = feature_slots(model)
        regression = model.stages[-1]
        super().__init__(slots, _get_levels_for_slots(model, slots))
        coefficients = regression.coefficients.toArray()
        self._intercept = regression.intercept
        self._coefficients = {
            name: np.append(coefficients[own], 0) for name, own in slots.items()
        }

    def _codes(self, name: str, values: np.ndarray) -> np.ndarray:
        coefficients = self._coefficients[name]
        return (
            coefficients[values] if name in self._levels else coefficients[0] * values
        )

    def _log_odds(self, codes: np.ndarray) -> np.ndarray:
        return sum(codes.T, self._intercept)

    def _rescore(
        self,
        own: np.ndarray,
        donors: np.ndarray,
        wanted: np.ndarray,
        log_odds: np.ndarray,
    ) -> None:
        # Summing anew, always in one order, keeps rounding from breaking ties.
        for feature, donor in np.ndindex(log_odds.shape[1:]):
            codes = own.copy()
            codes[:, feature] = donors[:, donor, feature]
            log_odds[:, feature, donor] = self._log_odds(codes)


class _Split(NamedTuple):
    """Rows with at most ``bound`` in ``slot`` go on to the leaves ``low``, the others to ``high``."""

    slot: int
    bound: float
    low: slice
    high: slice


class _FullTrees(NamedTuple):
    """Trees padded to one depth: per depth, what each node of each tree asks, and each tree's log odds by leaf."""

    questions: list[np.ndarray]
    leaves: np.ndarray

    def leaves_reached(self, answers: np.ndarray, rows: int) -> np.ndarray:
        """By tree and row, the number of the leaf. Per question, ``answers`` has a bit for each row that goes high."""
        turns = []
        reached = np.zeros((len(self.leaves), rows), np.uint8)
        for asked in self.questions:
            candidates = answers.take(asked, axis=0)
            # Each earlier turn halves the nodes that a row can be at.
            for went_high in turns:
                candidates, high = candidates.reshape(2, -1, *went_high.shape)
                high ^= candidates
                high &= went_high
                candidates ^= high
            turns.append(candidates[0])
            reached += reached
            reached |= np.unpackbits(candidates[0], axis=1, count=rows)
        return reached


class TreeScorer(Scorer):
    """Boosted trees, which are looked up rather than walked (after QuickScorer, Lucchese et al., 2015).

    A code stands for values that no split tells apart, and has a mask with one bit per leaf that they can reach.
    The masks of a row's codes have one leaf of each tree in common. That suits swaps, which change a single mask,
    and trees of any depth. Otherwise it is quicker to send all rows down the trees together, as one bit each.
    """

    def __init__(self, model: PipelineModel):
        slots, (roots, splits, leaves) = feature_slots(model), _read_trees(
            model.stages[-1]
        )
        splits_on = {
            name: [split for split in splits if split.slot in own]
            for name, own in slots.items()
        }
        tested = {
            name: sorted({split.slot for split in own})
            for name, own in splits_on.items()
        }
        super().__init__(slots, _get_levels_for_slots(model, tested))
        self._bounds = {
            name: np.unique([split.bound for split in own])
            for name, own in splits_on.items()
        }
        self._masks, self._asked_codes, forks = [], [], {}
        for name, own in splits_on.items():
            is_level = name in self._levels
            cases = np.array(
                [*tested[name], -1] if is_level else [*self._bounds[name], math.inf]
            )
            reached = np.ones((len(cases), len(leaves)), bool)
            first_question = sum(map(len, self._asked_codes))
            for slot, bound, low, high in own:
                goes_low = (cases == slot if is_level else cases) <= bound
                reached[goes_low, high] = reached[~goes_low, low] = False
                code = cases[:-1].searchsorted(slot if is_level else bound)
                forks[low.start, high.stop] = first_question + code, low, high
            self._asked_codes.append(
                np.arange(len(cases) - 1, dtype=np.min_scalar_type(len(cases)))
            )
            self._masks.append(
                np.packbits(
                    reached & ~np.isnan(leaves), axis=1, bitorder="little"
                ).view("<u8")
            )
        # Each word's leaves are followed by a zero, for a word in which no bit is left.
        self._leaves = np.pad(leaves.reshape(-1, _WORD_BITS), [(0, 0), (0, 1)])
        self._word_starts = np.arange(len(self._leaves)) * (_WORD_BITS + 1)
        self._full_trees = _full_trees(roots, forks, leaves)

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        if not self._full_trees:
            return super().probabilities(codes)
        log_odds = np.zeros(len(codes))
        for start in range(0, len(codes), _ROWS_PER_TRAVERSAL):
            rows = slice(start, start + _ROWS_PER_TRAVERSAL)
            answers = self._answers(codes[rows])
            sums = log_odds[rows]
            for trees in self._full_trees:
                for leaves, reached in zip(
                    trees.leaves, trees.leaves_reached(answers, len(sums))
                ):
                    sums += leaves.take(reached)
        return _logistic(log_odds)

    def _answers(self, codes: np.ndarray) -> np.ndarray:
        """Per level or bound that a split asks about, one bit per row: whether it has that level or lies above."""
        answers = []
        for name, asked, own in zip(self.features, self._asked_codes, codes.T):
            goes_high = np.equal if name in self._levels else np.greater
            answers.append(
                np.packbits(goes_high(own.astype(asked.dtype), asked[:, None]), axis=1)
            )
        return np.concatenate(answers)

    def _codes(self, name: str, values: np.ndarray) -> np.ndarray:
        return (
            values
            if name in self._levels
            else np.searchsorted(self._bounds[name], values)
        )

    def _log_odds(self, codes: np.ndarray) -> np.ndarray:
        log_odds = np.empty(len(codes))
        for rows, (common, *others) in self._masks_by_block(codes):
            for masks in others:
                common &= masks
            log_odds[rows] = self._sum_of_leaves(common)
        return log_odds

    def _rescore(
        self,
        own: np.ndarray,
        donors: np.ndarray,
        wanted: np.ndarray,
        log_odds: np.ndarray,
    ) -> None:
        donors = donors.astype(np.intp)
        for rows, masks in self._masks_by_block(own):
            before = ~np.zeros_like(masks[0])
            after = [before]
            for later in masks[:0:-1]:
                after.append(after[-1] & later)
            for feature, table in enumerate(self._masks):
                row, donor = wanted[rows, feature].nonzero()
                common = table[donors[rows][row, donor, feature]]
                common &= (before & after.pop())[row]
                log_odds[rows][row, feature, donor] = self._sum_of_leaves(common)
                before = before & masks[feature]

    def _masks_by_block(
        self, codes: np.ndarray
    ) -> Iterator[tuple[slice, list[np.ndarray]]]:
        codes, size = codes.astype(np.intp), math.ceil(
            _WORDS_PER_BLOCK / len(self._leaves)
        )
        for start in range(0, len(codes), size):
            rows = slice(start, start + size)
            yield rows, [
                table[column] for table, column in zip(self._masks, codes[rows].T)
            ]

    def _sum_of_leaves(self, words: np.ndarray) -> np.ndarray:
        """No word spans two trees, so it has one bit at most, and the bits below that one count its position.

        ``words`` is overwritten, which keeps the work within the cache.
        """
        words -= 1
        places = np.add(
            np.bitwise_count(words), self._word_starts, out=words.view(np.int64)
        )
        return self._leaves.take(places).sum(axis=1)


@lru_cache(maxsize=4)
def scorer_of(model: PipelineModel) -> Scorer:
    """The ``Scorer`` of a model. A stream asks for it once per batch."""
    return (
        TreeScorer(model)
        if isinstance(model.stages[-1], GBTClassificationModel)
        else LinearScorer(model)
    )


def with_inputs(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``INPUTS``, a struct of the model's scaled numbers and named levels, in the order of its features."""
    scaling, _, assembler, _ = model.stages
    numbers = assembler.getInputCols()[:-1]
    categorical = range(len(scorer_of(model).features) - len(numbers))
    fields = comma_separated(
        [*numbers, *(f"make_valid_utf8(levels[{number}])" for number in categorical)]
    )
    return scaling.transform(rows).select(
        *rows.columns, F.expr(f"struct({fields})").alias(INPUTS_COLUMN)
    )


def with_scores(rows: DataFrame, model: PipelineModel, name: str) -> DataFrame:
    """Add column ``name`` with the model's probability of late delivery."""
    ship_library(rows.sparkSession)
    scorer = scorer_of(model)
    score = F.arrow_udf(
        lambda inputs: pa.array(scorer.probabilities(scorer.encode(inputs))), "double"
    )
    return with_inputs(rows, model).select(
        *rows.columns, score(INPUTS_COLUMN).alias(name)
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 - 1 / (1 + np.exp(log_odds))


def _get_levels_for_slots(
    model: PipelineModel, slots: Mapping[str, Sequence[int]]
) -> dict[str, list[str]]:
    """Per categorical feature, the levels that the given slots of the vector indicate."""
    _, indicators, assembler, _ = model.stages
    levels = indicators.vocabulary
    numeric = len(assembler.getInputCols()) - 1
    return {
        name: [levels[slot - numeric] for slot in slots[name]]
        for name in list(slots)[numeric:]
    }


def _full_trees(
    roots: Sequence[slice],
    forks: Mapping[tuple[int, int], tuple[int, slice, slice]],
    leaves: np.ndarray,
) -> list[_FullTrees]:
    """All trees in blocks, or none if one is too deep. A leaf above the full depth forks into copies of itself.

    ``forks`` has each split's question and its two children, by the start and stop of the leaves below it.
    """
    nodes, questions = roots, []
    while any((node.start, node.stop) in forks for node in nodes):
        if len(questions) == _MAX_FULL_DEPTH:
            return []
        steps = [forks.get((node.start, node.stop), (0, node, node)) for node in nodes]
        questions.append(
            np.reshape([question for question, _, _ in steps], (len(roots), -1))
        )
        nodes = [child for _, *children in steps for child in children]
    log_odds = leaves[[node.start for node in nodes]].reshape(len(roots), -1)
    blocks = (
        slice(start, start + _TREES_PER_TRAVERSAL)
        for start in range(0, len(roots), _TREES_PER_TRAVERSAL)
    )
    return [
        _FullTrees([asked[block].T.copy() for asked in questions], log_odds[block])
        for block in blocks
    ]


def _read_trees(
    trees: GBTClassificationModel,
) -> tuple[list[slice], list[_Split], np.ndarray]:
    """Where each tree's leaves lie, all splits, and the log odds that each leaf adds. NaN pads trees to whole words."""
    lines = (
        line.strip(" ):").split()
        for line in trees.toDebugString.strip().splitlines()[1:]
    )
    roots, splits, leaves = [], [], []

    def read_node(weight: float) -> slice:
        first, words = len(leaves), next(lines)
        if words[0] == "Predict:":
            leaves.append(2 * weight * float(words[1]))
        else:
            _, _, slot, _, bound = words
            low = read_node(weight)
            _ = next(lines)
            high = read_node(weight)
            splits.append(_Split(int(slot), float(bound), low, high))
        return slice(first, len(leaves))

    for heading in lines:
        roots.append(read_node(weight=float(heading[-1])))
        leaves.extend([math.nan] * (-len(leaves) % _WORD_BITS))
    return roots, splits, np.array(leaves)
