"""Exact arithmetic for reports. Ties round away from zero, and division by zero returns null."""

from __future__ import annotations


def ratio(numerator: str, denominator: str, scale: int = 2) -> str:
    """Return SQL for the quotient of two integers or decimals, as ``decimal(22, scale)``.

    Doubles can round exact ties the wrong way and decimal division applies its own rounding, so
    the quotient is truncated to ``scale + 1`` decimal places before it is rounded.
    """
    multiplier = 10 ** (scale + 1)
    truncated = f"CAST({numerator} AS decimal(31,4)) * {multiplier} div nullif({denominator}, 0)"
    return f"CAST(({truncated}) * 0.{'0' * scale}1 AS decimal(22,{scale}))"


def percent(numerator: str, denominator: str) -> str:
    """Return SQL for ``numerator`` as a percentage of ``denominator``, to two decimal places."""
    return ratio(f"100 * ({numerator})", denominator)


def percent_of_rows(condition: str) -> str:
    """Return a SQL aggregate for the percentage of rows matching ``condition``. Null counts as false."""
    return percent(f"count_if({condition})", "count(*)")


def mean(value: str, scale: int = 2) -> str:
    """Return a SQL aggregate for the rounded mean of the non-null values."""
    return ratio(f"sum({value})", f"count({value})", scale)


def population_deviation(value: str) -> str:
    """Return a SQL aggregate for the population standard deviation of integers, using exact moments."""
    count = f"count({value})"
    total = f"CAST(sum({value}) AS decimal(19,0))"
    sum_of_squares = f"CAST(sum(bigint({value}) * ({value})) AS decimal(19,0))"
    return ratio(
        f"floor(1000 * sqrt({count} * {sum_of_squares} - {total} * {total}))",
        f"1000 * {count}",
    )


def total_or_zero(amount: str) -> str:
    """Return a SQL aggregate that sums a monetary amount, defaulting to 0 if there are no non-null values."""
    return f"CAST(coalesce(sum({amount}), 0) AS decimal(22,2))"


def share_or_zero(numerator: str, denominator: str) -> str:
    """Return SQL for the unrounded ratio as a double, or 0 when ``denominator`` is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"
