"""SQL expression builders that find, merge, extract and replace text spans.

A span is a struct with ``start`` and ``stop`` as zero-based code point offsets; ``stop`` is exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from dockline.functions.expressions import comma_separated, quoted
from dockline.llm.expressions import let, prefix_sums

CONTEXT_CHARS = 40


@dataclass(frozen=True)
class Pattern:
    """A regular expression for one ``kind`` of span.

    ``accepts`` is a SQL predicate on ``hit.value``, the matched text. ``needs`` is a cheap prefilter
    regex that must occur in every match, so that texts without it can be skipped.
    """

    kind: str
    regex: str
    accepts: str = "true"
    needs: str = ""


def find_matches(text: str, pattern: Pattern) -> str:
    """Find the leftmost non-overlapping matches that satisfy ``pattern.accepts``. Rejected matches aren't retried.

    Each match is a span with its ``kind``, its ``value``, and up to ``CONTEXT_CHARS`` characters of context
    ``before`` and ``after`` it, truncated at the neighbouring match.
    """
    regex = quoted(pattern.regex)
    match_struct = f"""named_struct(
        'kind', {quoted(pattern.kind)}, 'start', ends[nth] - length(piece), 'stop', ends[nth], 'value', piece,
        'before', substring(gaps[nth], -{CONTEXT_CHARS}), 'after', substring(gaps[nth + 1], 1, {CONTEXT_CHARS}))"""
    with_offsets = let(
        f"transform(found, (piece, nth) -> {match_struct})",
        gaps=f"split({text}, {regex}, -1)",
        ends=prefix_sums(
            "transform(found, (piece, nth) -> length(gaps[nth]) + length(piece))"
        ),
    )
    matches = let(
        f"if(size(found) > 0, {with_offsets}, array())",
        found=f"regexp_extract_all({text}, {regex}, 0)",
    )
    return f"filter({matches}, hit -> {pattern.accepts})"


def find_all_matches(text: str, patterns: Sequence[Pattern]) -> str:
    """Find the matches of several patterns. Matches of different patterns may overlap."""
    groups = []
    for prefilter in dict.fromkeys(pattern.needs for pattern in patterns):
        matches = f"concat({comma_separated(find_matches(text, pattern) for pattern in patterns if pattern.needs == prefilter)})"
        groups.append(
            f"if({text} RLIKE {quoted(prefilter)}, {matches}, array())"
            if prefilter
            else matches
        )
    return f"concat({comma_separated(groups)})"


def sort_spans(spans: str, kinds: Sequence[str]) -> str:
    """Deduplicate spans as (kind, start, stop), sorted by start and then in the order of ``kinds``."""
    kind_array = f"array({comma_separated(map(quoted, kinds))})"
    sort_keys = f"transform({spans}, one -> struct(one.start, int(array_position({kind_array}, one.kind)) AS rank, one.stop))"
    distinct_keys = (
        "filter(keys, (one, place) -> place = 0 OR one != get(keys, place - 1))"
    )
    sorted_spans = f"transform({distinct_keys}, one -> struct({kind_array}[one.rank - 1] AS kind, one.start, one.stop))"
    return let(sorted_spans, keys=f"sort_array({sort_keys})")


def merge_spans(spans: str) -> str:
    """Merge overlapping and adjacent spans into sorted, disjoint (start, stop) spans."""
    merged_starts = (
        "filter(lows, (low, place) -> place = 0 OR low > get(highs, place - 1))"
    )
    merged_stops = (
        "filter(highs, (high, place) -> coalesce(get(lows, place + 1) > high, true))"
    )
    return let(
        f"zip_with({merged_starts}, {merged_stops}, (low, high) -> named_struct('start', low, 'stop', high))",
        loose=spans,
        lows="sort_array(loose.start)",
        highs="sort_array(loose.stop)",
    )


def total_length(spans: str) -> str:
    """Sum the lengths of the spans."""
    return f"aggregate({spans}, 0L, (covered, one) -> covered + one.stop - one.start)"


def extract_span_texts(text: str, spans: str) -> str:
    """Extract the substring covered by each span.

    Slicing UTF-8 requires a scan from the start every time, so the text is sliced as UTF-32. The
    decoder strips one byte-order mark, so one is prepended to each slice.
    """
    span_bytes = "concat(X'0000FEFF', substring(wide, 4 * one.start + 1, 4 * (one.stop - one.start)))"
    return let(
        f"transform({spans}, one -> decode({span_bytes}, 'UTF-32'))",
        wide=f"encode({text}, 'UTF-32')",
    )


def replace_spans(text: str, spans: str, placeholder: str) -> str:
    """Merge the spans and replace each merged span in the text with ``placeholder``."""
    gaps = f"""zip_with(concat(array(0), holes.stop), concat(holes.start, array(length({text}))),
        (low, high) -> named_struct('start', low, 'stop', high))"""
    replaced = f"array_join({extract_span_texts(text, gaps)}, {quoted(placeholder)})"
    return let(f"if(size(holes) > 0, {replaced}, {text})", holes=merge_spans(spans))


def format_spans(spans: str) -> str:
    """Format the spans as a comma-separated string of ``kind:start:stop`` entries."""
    return f"array_join(transform({spans}, one -> concat_ws(':', one.kind, string(one.start), string(one.stop))), ',')"
