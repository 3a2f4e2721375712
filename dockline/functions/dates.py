"""Date parsing and calendar arithmetic, independent of the session time zone and parser policy."""

from __future__ import annotations

from collections.abc import Mapping

from dockline.functions.expressions import quoted

# Date formats used by the order system: M/d/yyyy H:mm and yyyy-MM-dd HH:mm:ss. Each regex maps to
# the replacement that puts its parts in ISO order, or None if they already are.
DATE_FORMS = {
    r"(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d)": "$3-$1-$2 $4",
    r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": None,
}


def parse_timestamp(text: str, formats: Mapping[str, str | None] = DATE_FORMS) -> str:
    """Return SQL that parses ``text`` as ``timestamp_ntz``; null for unrecognized formats or invalid dates."""
    branches = []
    for pattern, replacement in formats.items():
        anchored_pattern = quoted(rf"\A{pattern}\z")
        iso_text = (
            f"regexp_replace({text}, {anchored_pattern}, {quoted(replacement)})"
            if replacement
            else text
        )
        branches.append(f"WHEN {text} RLIKE {anchored_pattern} THEN {iso_text}")
    return f"try_cast(CASE {' '.join(branches)} END AS timestamp_ntz)"


def day_key(date: str) -> str:
    """Return SQL for the yyyyMMdd integer key of a date or ``timestamp_ntz``."""
    return f"bigint(year({date}) * 10000 + month({date}) * 100 + day({date}))"


def iso_weekday(date: str) -> str:
    """Return SQL for the ISO day of the week (Monday = 1, Sunday = 7)."""
    return f"smallint(weekday({date}) + 1)"


def utc_day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_month(timestamp: str) -> str:
    """Return SQL for the first day of a timestamp's UTC month."""
    return f"trunc({utc_day(timestamp)}, 'month')"


def utc_week(timestamp: str) -> str:
    """Return SQL for the Monday of a timestamp's UTC week."""
    return f"trunc({utc_day(timestamp)}, 'week')"
