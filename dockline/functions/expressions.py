"""Small helpers for composing Spark SQL fragments."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for use in ``select``, ``groupBy`` and ``agg``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def evaluate_once(sql: str) -> str:
    """Wrap an expensive expression so it is evaluated once, even when filtered on. Use at most one per ``select``.

    Predicate pushdown copies an ordinary column's expression into the filter, but Spark does not
    push a filter on a generator's output below the generator.
    """
    return f"explode_outer(array({sql}))"


def quoted(text: str) -> str:
    """Return ``text`` as a SQL string literal, also escaping Spark's ``${variable}`` substitution syntax."""
    escaped = text.replace("\\", r"\\").replace("'", r"\'").replace("${", r"$\u007B")
    return f"'{escaped}'"


def comma_separated(fragments: Iterable[object]) -> str:
    """Join the fragments into a comma-separated argument list."""
    return ", ".join(map(str, fragments))
