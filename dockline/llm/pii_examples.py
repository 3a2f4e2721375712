"""Synthetic annotated sentences for training the PII model when no annotated real text is available.

Every value is generated from a template and a hash, so the output is deterministic and uses no real personal data.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, digits

from pyspark.sql import DataFrame, SparkSession

from dockline.functions.expressions import comma_separated, named_columns, quoted
from dockline.llm.expressions import let
from dockline.llm.pii_formats import NON_PII_KEYWORDS, PII_KEYWORDS, luhn_remainder

# Character set for each template placeholder. A trailing L is a valid Luhn check digit, and W an invalid one.
PLACEHOLDERS = {
    "#": digits,
    "N": digits[1:],
    "X": ascii_lowercase,
    "H": digits + "abcdef",
}

# PII in any context.
PII_TEMPLATES = {
    "email": (
        "XXXXX.XXXX@XXXXX.com",
        "XXX##@XXXX#.XXXXXX.org",
        "XXXXX [at] XXXXX [dot] com",
        "XXXX(at)XXXXXX.de",
        "XXXXXX @ XXXX dot net",
    ),
    "ip": (
        "2HHH:HHH:HHHH:HH:HHHH:HHHH:HHH:HHHH",
        "2HHH:HHH::HHHH:HH",
        "fe80::HHH:HHHH:HHHH:HHHH",
        "1##[.]N#[.]#[.]1##",
    ),
    "card": ("N### #### #### ###L", "N###-####-####-###L", "3### ###### ####L"),
    "phone": (
        "+N (###) ###-####",
        "+N# ## #### ####",
        "+N# # ## ## ## ##",
        "+N###########",
        "+N-###-###-####",
        "(N##) ###-####",
        "(0##) #### ####",
    ),
}
# PII unless the surrounding words or characters indicate otherwise.
LIKELY_PII_TEMPLATES = {
    "ip": ("1##.N#.1##.N#", "N#.1##.#.1##", "N#.N#.N#.#", "21#.1##.23#.1##"),
    "card": ("N##############L", "#### #### #### ####", "####.####.####.####"),
    "phone": (
        "N##-###-####",
        "N##.###.####",
        "0# ## ## ## ##",
        "0#.##.##.##.##",
        "0## #### ####",
        "0###/### ####",
    ),
}
# PII only when preceded by a PII keyword.
UNLIKELY_PII_TEMPLATES = {
    "ip": ("N.#.#.#",),
    "card": ("###############W", "##############W"),
    "phone": ("N#########", "0##########", "N## ### ####", "N## ### ###", "N#######"),
}
# Never PII.
HARD_NEGATIVE_TEMPLATES = {
    "time": (
        "20##-0N-1#",
        "1#.0N.19##",
        "1#-0N-20##",
        "20##-0N-2# 1#",
        "1#:3#:4#",
        "20##0N1#1#3#4#",
        "1############",
    ),
    "version": ("N#.#.N###.N##", "N.N##.N###.###", "XXXXX@N.#.##", "XXXXXXX@N#.#"),
    "book": ("978-#-####-####-#", "978##########"),
    "amount": ("N ### ### ###", "N#.######", "N##.#######", "N##################"),
    "list": ("19## 19## 20## 20##", "N# N# N# N#", "N N# N## N# N", "N#:#:N#"),
}
_NEUTRAL_PREFIXES = (
    "",
    "XXXX XXX ",
    "XXXXXXX, ",
    "XX XXXXX.\n",
    "XXXXX: ",
    "XXX (",
    "XXXX!! ",
)
_ATTACHED_PREFIXES = ("XXX v", "XXXX $", "XX XXX-", "XXXX/", "N.", "XXXX_")
_CUE_CONNECTORS = (" ", ": ", " is ", " number ", " me at ")
_SUFFIXES = ("", ".", " XXXX XXX.", ", XXXXX", ".\nXXXX", ") XXX")


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 8_000
) -> DataFrame:
    """Generate ``text`` and ``spans`` for sentences that each contain one value, annotated if it is PII."""
    # A value is labelled as PII when its template score and context score sum to more than zero.
    value_structs = [
        f"struct('{kind}' AS kind, {quoted(template)} AS layout, {score} AS lean)"
        for templates_by_kind, score in (
            (PII_TEMPLATES, 3),
            (LIKELY_PII_TEMPLATES, 1),
            (UNLIKELY_PII_TEMPLATES, -1),
            (HARD_NEGATIVE_TEMPLATES, -3),
        )
        for kind, templates in templates_by_kind.items()
        for template in templates
    ]
    contexts = [
        (
            f"concat('XXX ', {_random_literal(PII_KEYWORDS, 'cue')}, {_random_literal(_CUE_CONNECTORS, 'link')})",
            2,
        ),
        (
            f"concat('XXX ', {_random_literal(NON_PII_KEYWORDS, 'cue')}, {_random_literal(_CUE_CONNECTORS, 'link')})",
            -2,
        ),
        (_random_literal(_ATTACHED_PREFIXES, "lead"), -2),
        *[(_random_literal(_NEUTRAL_PREFIXES, "lead"), 0)] * 2,
    ]
    context_structs = [
        f"struct({template} AS layout, {score} AS lean)" for template, score in contexts
    ]
    sampled = spark.range(num_examples, numPartitions=1).select(
        "id",
        *named_columns(
            value=_random_choice(value_structs, "value"),
            setting=_random_choice(context_structs, "setting"),
        ),
    )
    value_with_check_digit = let(
        "replace(replace(filled, 'L', string(due % 10)), 'W', string((due + 1) % 10))",
        filled=_fill_template("value.layout"),
        due="10 - " + luhn_remainder("translate(filled, 'LW', '00')"),
    )
    sentence_parts = sampled.select(
        "value.kind",
        *named_columns(
            lead=_fill_template("setting.layout"),
            body=value_with_check_digit,
            ending=_fill_template(_random_literal(_SUFFIXES, "ending")),
            personal="value.lean + setting.lean > 0",
        ),
    )
    span = "named_struct('kind', kind, 'start', length(lead), 'stop', length(lead) + length(body))"
    return sentence_parts.select(
        *named_columns(
            text="concat(lead, body, ending)",
            spans=f"if(personal, array({span}), array())",
        )
    )


def _random_choice(choices: Sequence[str], salt: str) -> str:
    return f"array({comma_separated(choices)})[int(pmod(xxhash64(id, '{salt}'), {len(choices)}))]"


def _random_literal(values: Sequence[str], salt: str) -> str:
    return _random_choice([quoted(value) for value in values], salt)


def _fill_template(template: str) -> str:
    when_clauses = " ".join(
        f"WHEN '{placeholder}' THEN substring('{charset}', int(pmod(xxhash64(id, form, place), {len(charset)})) + 1, 1)"
        for placeholder, charset in PLACEHOLDERS.items()
    )
    characters = f"transform(split(form, ''), (mark, place) -> CASE mark {when_clauses} ELSE mark END)"
    return let(f"array_join({characters}, '')", form=template)
