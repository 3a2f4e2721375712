"""Quality filtering by weak supervision.

Each rule checks one metric and votes good, votes bad or abstains. Expectation-maximisation (EM) estimates each
rule's accuracy on good and on bad documents from the agreement between rules alone (Dawid and Skene, 1979).
A document is then scored by its posterior probability of being good, so one unreliable rule can't reject it.

Text metrics are computed once, in the JVM. Fitting needs only the count of each combination of votes.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.functions.expressions import comma_separated, named_columns, quoted
from dockline.llm import screen
from dockline.llm.documents import TEXT_HASH, select_texts
from dockline.llm.expressions import let
from dockline.session import materialize

GOOD, BAD, ABSTAIN = 1, -1, 0
REPEAT_WINDOW = 5
MAX_ITERATIONS = 200
# Rule accuracies and the fraction of good documents are smoothed towards this prior, weighted as a small fraction
# of the corpus. This keeps the classes separated when the corpus contains only one of them.
PRIOR_ACCURACY = 0.8
PRIOR_WEIGHT = 0.002

Votes = tuple[int, ...]


@dataclass(frozen=True)
class LabelingRule:
    """Votes bad or good when the corresponding SQL condition on the metrics holds, and otherwise abstains."""

    name: str
    bad: str
    good: str

    @property
    def vote(self) -> str:
        """The SQL expression for the rule's vote."""
        return f"CASE WHEN {self.bad} THEN {BAD} WHEN {self.good} THEN {GOOD} ELSE {ABSTAIN} END"


RULES = (
    LabelingRule("length", bad="n_words < 15", good="n_words >= 50"),
    LabelingRule(
        "word_length",
        bad="word_chars / n_words NOT BETWEEN 3 AND 10",
        good="word_chars / n_words BETWEEN 4.5 AND 7",
    ),
    LabelingRule(
        "symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols < 0.01 * n_words"
    ),
    LabelingRule(
        "letters",
        bad="n_non_letters > 0.12 * word_chars",
        good="n_non_letters < 0.07 * word_chars",
    ),
    LabelingRule(
        "capitals",
        bad="n_capitals > 0.4 * word_chars",
        good="n_capitals < 0.1 * word_chars",
    ),
    LabelingRule(
        "plain_words",
        bad="n_plain_words < 0.7 * n_words",
        good="n_plain_words > 0.9 * n_words",
    ),
    LabelingRule(
        "short_words",
        bad="n_words >= 50 AND n_short_words < 0.05 * n_words",
        good="n_short_words > 0.15 * n_words",
    ),
    LabelingRule(
        "finished_lines",
        bad="n_finished_lines < 0.3 * n_lines",
        good="n_finished_lines > 0.8 * n_lines",
    ),
    LabelingRule(
        "repeated_lines",
        bad="n_dup_lines > 0.3 * n_lines",
        good="n_dup_lines < 0.1 * n_lines",
    ),
    LabelingRule(
        "repeated_phrases",
        bad="n_repeat_words > 0.15 * n_words",
        good="n_repeat_words < 0.05 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and on bad documents."""

    good_share: float
    right_on_good: Sequence[float]
    right_on_bad: Sequence[float]

    def weights(self) -> list[dict[int, float]]:
        """Return, per rule, each vote's contribution to the log odds that a document is good."""
        return [
            {
                GOOD: math.log(sensitivity / (1 - specificity)),
                BAD: math.log((1 - sensitivity) / specificity),
                ABSTAIN: 0.0,
            }
            for sensitivity, specificity in zip(self.right_on_good, self.right_on_bad)
        ]

    @property
    def prior_log_odds(self) -> float:
        """The log odds that a document is good when all rules abstain."""
        return math.log(self.good_share / (1 - self.good_share))


def measure_quality(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the rules' metrics for each input row. Null text is treated as empty.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` counts the words inside any five-word window that occurs more than once in the text.
    """
    tokenized = select_texts(docs).select(
        "doc_id",
        *named_columns(
            text_hash=TEXT_HASH,
            words=r"regexp_extract_all(text, '\\S+', 0)",
            lines=r"filter(split(text, '\n'), line -> line RLIKE '\\S')",
            unusual=r"regexp_replace(text, '[a-z\\s\\p{Ll}\\p{Lo}\\p{M}]+', '')",
        ),
    )
    plain_word_regex = quoted(
        r"""^[("'«“¿¡]?\p{Lu}?[a-z\p{Ll}\p{Lo}\p{M}'’-]*+[.,;:?!)"»”]{0,2}$"""
    )
    return tokenized.select(
        "doc_id",
        "text_hash",
        *named_columns(
            n_words="bigint(size(words))",
            word_chars="bigint(length(concat_ws('', words)))",
            n_symbols=_count_chars("#*$%&|<>"),
            n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
            n_repeat_words=_count_repeated_words(),
            n_capitals=_count_chars(r"\p{Lu}"),
            n_non_letters=_count_chars(r"\P{L}"),
            n_plain_words=f"size(filter(words, word -> word RLIKE {plain_word_regex}))",
            n_short_words="size(filter(words, word -> octet_length(word) IN (2, 3)))",
            n_lines="size(lines)",
            n_finished_lines="""size(filter(lines, line -> substring(line, -3) RLIKE '[.!?。"”»]'))""",
        ),
    )


def score_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the metrics with ``base_failed``, ``kept``, ``quality`` (the posterior) and the rules' ``votes``.

    ``base_failed`` flags a text with fewer than 10 words, or with over 20% of them in repeated windows. Any
    other text is kept if its quality is at least ``threshold``. All rules abstain on null or blank text. Returns
    one row per input row, including rows with null or duplicate ids. Other input columns are ignored.
    """
    votes = comma_separated(
        f"if(n_words = 0, {ABSTAIN}, {rule.vote})" for rule in rules
    )
    with_votes = materialize(measure_quality(docs)).withColumn(
        "votes", F.expr(f"array({votes})")
    )
    # Collects at most 3 ** len(rules) rows.
    vote_counts = {
        tuple(pattern): count
        for pattern, count in with_votes.groupBy("votes").count().collect()
    }
    model = fit_label_model(vote_counts, len(rules))
    log_odds_terms = (
        f"CASE votes[{index}] WHEN {GOOD} THEN {weight[GOOD]}D WHEN {BAD} THEN {weight[BAD]}D ELSE 0 END"
        for index, weight in enumerate(model.weights())
    )
    scored = with_votes.withColumns(
        {
            "base_failed": F.expr(
                "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
            ),
            "quality": F.expr(
                f"1 / (1 + exp(-({' + '.join([f'{model.prior_log_odds}D', *log_odds_terms])})))"
            ),
        }
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )


def remove_low_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` keeps, unchanged. Each row is scored on its own text, regardless of id."""
    rejected = (
        score_quality(docs, rules, threshold)
        .filter("NOT kept")
        .select("doc_id", "text_hash")
    )
    return screen.without(docs, materialize(rejected.distinct()))


def fit_label_model(vote_counts: Mapping[Votes, int], n_rules: int) -> LabelModel:
    """Fit the label model with EM, given the document count for each combination of votes."""
    patterns = sorted(vote_counts.items())
    prior_strength = max(PRIOR_WEIGHT * sum(vote_counts.values()), 1)
    model = LabelModel(
        PRIOR_ACCURACY, [PRIOR_ACCURACY] * n_rules, [PRIOR_ACCURACY] * n_rules
    )
    for _ in range(MAX_ITERATIONS):
        previous, model = model, _em_step(model, patterns, prior_strength)
        if (
            math.dist(
                *(
                    (m.good_share, *m.right_on_good, *m.right_on_bad)
                    for m in (previous, model)
                )
            )
            < 1e-7
        ):
            break
    return model


def _em_step(
    model: LabelModel, patterns: Sequence[tuple[Votes, int]], prior_strength: float
) -> LabelModel:
    """Run one EM step: compute expected class counts from the posteriors, then re-estimate the model."""
    weights = model.weights()
    class_counts = {GOOD: 0.0, BAD: 0.0}
    votes_by_class = {
        label: [{GOOD: 0.0, BAD: 0.0, ABSTAIN: 0.0} for _ in weights]
        for label in class_counts
    }
    for votes, count in patterns:
        log_odds = model.prior_log_odds + sum(
            weight[vote] for weight, vote in zip(weights, votes)
        )
        for label in class_counts:
            expected_count = count * (1 + math.tanh(label * log_odds / 2)) / 2
            class_counts[label] += expected_count
            for rule_counts, vote in zip(votes_by_class[label], votes):
                rule_counts[vote] += expected_count

    def smoothed_rate(successes: float, failures: float) -> float:
        return (successes + prior_strength * PRIOR_ACCURACY) / (
            successes + failures + prior_strength
        )

    sensitivities = [
        smoothed_rate(counts[GOOD], counts[BAD]) for counts in votes_by_class[GOOD]
    ]
    # Clamp each rule to be no worse than chance, so a good vote never lowers a document's score.
    specificities = [
        max(smoothed_rate(counts[BAD], counts[GOOD]), 1 - sensitivity)
        for counts, sensitivity in zip(votes_by_class[BAD], sensitivities)
    ]
    return LabelModel(
        smoothed_rate(class_counts[GOOD], class_counts[BAD]),
        sensitivities,
        specificities,
    )


def _count_chars(char_class: str) -> str:
    """Build SQL that counts characters in ``char_class``. Whitespace and lowercase letters are never counted."""
    return f"bigint(length(regexp_replace(unusual, {quoted(f'[^{char_class}]+')}, '')))"


def _count_repeated_words() -> str:
    """Build SQL that counts the words covered by repeated n-grams, found by sorting and comparing neighbours."""
    ngram = f"concat_ws(' ', {comma_separated(f'words[start + {offset}]' for offset in range(REPEAT_WINDOW))})"
    is_duplicate = "one.phrase = get(ordered, place - 1).phrase OR one.phrase = get(ordered, place + 1).phrase"
    new_word_counts = f"transform(starts, (start, place) -> least({REPEAT_WINDOW}, start - get(starts, place - 1)))"
    covered_count = let(
        f"aggregate({new_word_counts}, 0L, (so_far, more) -> so_far + more)",
        ordered="sort_array(transform(phrases, (phrase, start) -> named_struct('phrase', phrase, 'start', start)))",
        starts=f"sort_array(transform(filter(ordered, (one, place) -> {is_duplicate}), one -> one.start))",
    )
    repeated_count = let(
        f"if(size(array_distinct(phrases)) = size(phrases), 0L, {covered_count})",
        phrases=f"transform(sequence(0, size(words) - {REPEAT_WINDOW}), start -> {ngram})",
    )
    return f"if(size(words) > {REPEAT_WINDOW}, {repeated_count}, 0L)"
