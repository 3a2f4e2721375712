"""SQL expression builders for array operations that scale near-linearly with text length."""

from __future__ import annotations


def let(body: str, **bindings: str) -> str:
    """Return SQL that evaluates ``body`` with each keyword bound to its value. Bindings may reference earlier ones.

    Each value is evaluated once. A regular column has no such guarantee: the optimizer may inline it into a
    lambda, where it is re-evaluated for every element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_sums(array_expr: str) -> str:
    """Return SQL for the inclusive prefix sums of an integer array, using a Hillis-Steele scan."""
    scan_step = "transform(sums, (own, place) -> own + coalesce(get(sums, place - shiftleft(1, step)), 0))"
    scan = f"aggregate(sequence(0, int(log2(size(terms) + 1))), terms, (sums, step) -> {scan_step})"
    return let(scan, terms=array_expr)


def sha256(text: str) -> str:
    """Return SQL for the SHA-256 digest of UTF-8 text, as lowercase hex."""
    return f"sha2({text}, 256)"
