"""SQL expressions for parsing the CSV extracts: Latin-1, one record per line, columns resolved by header.

Spark's CSV reader assumes the same column order in all files and accepts unclosed quotes. Neither
suits the extracts, so their lines are parsed with these expressions instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from dockline import schemas
from dockline.functions.dates import DATE_FORMS
from dockline.functions.expressions import comma_separated, quoted

ENCODING = "ISO-8859-1"
# Field values that are parsed as null.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN")

# A field is quoted only if it starts with a quote. Possessive quantifiers avoid stack overflow on long fields.
_FIELD = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_VALID_LINE_PATTERN = quoted(rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z")
_NEXT_FIELD = quoted(rf"({_FIELD}),")
_NUMERAL = r"[+-]?\d++(?:\.\d++)?+"
_NUMERALS = quoted(rf"\A(?:{_NUMERAL}(?:,|\z))*+\z")

KNOWN_HEADERS = f"array({comma_separated(quoted(column.header) for column in schemas.LINE_COLUMNS)})"
REQUIRED_HEADERS = f"array({comma_separated(quoted(column.header) for column in schemas.STORED_COLUMNS)})"


class Dialect(NamedTuple):
    """The null markers and date formats used by a source."""

    null_markers: Sequence[str] = NULL_MARKERS
    date_forms: Mapping[str, str | None] = DATE_FORMS


DEFAULT_DIALECT = Dialect()


def split_lines(content: str) -> str:
    """Return SQL that decodes a file's bytes and splits them on LF or CRLF, dropping empty lines."""
    text = rf"replace(concat(decode({content}, '{ENCODING}'), '\n'), '\r\n', '\n')"
    return rf"array_remove(split({text}, '\n'), '')"


def split_fields(line: str) -> str:
    """Return SQL that splits a line into fields and unquotes them; null if a quoted field is malformed."""
    unquoted = """if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE {_VALID_LINE_PATTERN}
        THEN transform(regexp_extract_all(concat({line}, ','), {_NEXT_FIELD}), field -> {unquoted})
    END"""


def header_names(line: str) -> str:
    """Return SQL for the column names in a header line, or an empty array if the line is null."""
    return f"coalesce({split_fields(line)}, split({line}, ','), array())"


def layout(headers: str) -> str:
    """Return SQL for a header's layout struct, including each known column's zero-based index (-1 if missing)."""
    return f"""named_struct(
        'is_loadable', size(array_except({REQUIRED_HEADERS}, {headers})) = 0,
        'field_count', size({headers}),
        'places', transform({KNOWN_HEADERS}, known -> int(array_position({headers}, known)) - 1)
    )"""


def first_non_numeric_index(values: str) -> str:
    """Return SQL for the zero-based index of the first string that isn't a plain number; null if all are.

    A single regex match on the joined array provides a fast path for the common, all-numeric case.
    """
    numeric_flags = f"transform({values}, text -> text RLIKE {_NUMERALS})"
    return f"if(array_join({values}, ',') RLIKE {_NUMERALS}, NULL, array_position({numeric_flags}, false) - 1)"
