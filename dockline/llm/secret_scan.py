"""Secret scanning: detects known formats, plus any string that looks random for its encoding.

Every long run of key-like characters is evaluated with the tests in ``randomness``. A small p-value indicates
ordinary text. The Benjamini-Hochberg procedure sets the cutoff, which bounds the expected fraction of secrets
among the runs dismissed as ordinary text. The tests gain power with length, so each length class gets its own
cutoff, computed from all candidates in the corpus. Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.functions.expressions import comma_separated, named_columns, quoted
from dockline.llm import randomness, spans
from dockline.llm.documents import select_texts
from dockline.llm.expressions import let
from dockline.llm.spans import Pattern
from dockline.session import materialize

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN_FORMATS = (
    Pattern(
        "assign",
        _ASSIGNMENT,
        f"length(regexp_extract(hit.value, {quoted(_ASSIGNMENT)}, 2)) >= 6",
    ),
    Pattern("access", "AKIA[A-Z0-9]{16,}", needs="AKIA"),
    Pattern("hex", "[0-9a-f]{24,}"),
)
# Plain numbers and uppercase, lowercase or capitalised words are not treated as encoded data.
_PLAIN_TEXT_PATTERN = (
    "^(?:[0-9+/_-]++|[A-Z+/_-]++|(?:[+/_-]*+[A-Z]?[a-z]*+(?:[+/_-]++|$))++)$"
)
RUN, SEGMENT = (
    Pattern(
        "random",
        f"(?<!{char_class}){char_class}{{20,}}+",
        f"NOT hit.value RLIKE {quoted(_PLAIN_TEXT_PATTERN)}",
    )
    for char_class in ("[A-Za-z0-9+/_-]", "[A-Za-z0-9]")
)
KINDS = [pattern.kind for pattern in (*KNOWN_FORMATS, RUN)]

FALSE_DISCOVERY_RATE = 0.01
# P-values are rounded up to a log-scale grid with this many steps per decade and a minimum of 1e-20.
GRID_STEPS = 50
GRID_DECADES = 20


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return ``doc_id``, ``known`` (known-format spans) and ``spans`` (all secret spans) for each input row.

    Spans are (kind, start, stop), ordered by start and then by kind; spans of different kinds may overlap. Null
    or empty text has no spans. Null and duplicate ids are passed through, and other columns are ignored.
    """
    scanned = materialize(
        select_texts(docs).select(
            "doc_id",
            *named_columns(known=_known_format_spans(), candidates=_candidate_spans()),
        )
    )
    random_spans = _filter_random_candidates(
        "candidates", compute_fdr_cutoffs(scanned, false_discovery_rate)
    )
    return scanned.select(
        "doc_id",
        "known",
        *named_columns(spans=spans.sort_spans(f"concat(known, {random_spans})", KINDS)),
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[SECRET]",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``. Null texts and other columns are unchanged."""
    cutoffs = compute_fdr_cutoffs(
        select_texts(docs).select(*named_columns(candidates=_candidate_spans())),
        false_discovery_rate,
    )
    secret_spans = f"concat({_known_format_spans()}, {_filter_random_candidates(_candidate_spans(), cutoffs)})"
    return docs.withColumn(
        "text", F.expr(spans.replace_spans("text", secret_spans, placeholder))
    )


def compute_fdr_cutoffs(
    scanned: DataFrame, false_discovery_rate: float
) -> dict[int, float]:
    """Return the Benjamini-Hochberg p-value cutoff for each length class in ``candidates``.

    Candidates at or below the cutoff are dismissed as ordinary text. Classes with no such candidates are omitted.
    The procedure runs on a histogram of the p-values, whose size doesn't depend on the corpus.
    """
    bucket = f"least(floor(-{GRID_STEPS} * log10(greatest(p, {randomness.MIN_P_VALUE}))), {GRID_STEPS * GRID_DECADES})"
    candidates = scanned.selectExpr("inline(candidates)")
    histogram = candidates.groupBy(
        "length_class", *named_columns(bound=f"pow(10, -{bucket} / {GRID_STEPS})")
    ).count()
    rank = "sum(count) OVER (PARTITION BY length_class ORDER BY bound)"
    cdf = histogram.withColumn(
        "share", F.expr(f"{rank} / sum(count) OVER (PARTITION BY length_class)")
    )
    significant = cdf.filter(F.col("bound") <= false_discovery_rate * F.col("share"))
    return dict(significant.groupBy("length_class").agg(F.max("bound")).collect())


def _known_format_spans() -> str:
    return spans.sort_spans(spans.find_all_matches("text", KNOWN_FORMATS), KINDS)


def _candidate_spans() -> str:
    """Build SQL for the runs that match an encoding's alphabet, each with its p-value and log2 length class."""
    p_value = let(
        f"if(alphabet IS NULL, NULL, {randomness.p_value('run.value', 'alphabet')})",
        alphabet=randomness.infer_alphabet("run.value"),
    )
    candidate = f"struct(run.kind, run.start, run.stop, int(log2(run.stop - run.start)) AS length_class, {p_value} AS p)"
    return f"filter(transform({_runs_and_segments()}, run -> {candidate}), run -> run.p IS NOT NULL)"


def _runs_and_segments() -> str:
    """Build SQL for each run and its long alphanumeric segments, since a prefix or path can mask a key's randomness."""
    absolute_span = "struct(bit.kind, whole.start + bit.start AS start, whole.start + bit.stop AS stop, bit.value)"
    segments = f"filter({spans.find_matches('whole.value', SEGMENT)}, bit -> bit.value != whole.value)"
    full_run = "array(struct(whole.kind, whole.start, whole.stop, whole.value))"
    combined = f"concat({full_run}, transform({segments}, bit -> {absolute_span}))"
    return f"flatten(transform({spans.find_matches('text', RUN)}, whole -> {combined}))"


def _filter_random_candidates(candidates: str, cutoffs: dict[int, float]) -> str:
    class_cutoffs = comma_separated(
        f"{cutoffs.get(length_class, -1)}D" for length_class in range(32)
    )
    random_runs = (
        f"filter({candidates}, run -> run.p > array({class_cutoffs})[run.length_class])"
    )
    return f"transform({random_runs}, run -> struct(run.kind, run.start, run.stop))"
