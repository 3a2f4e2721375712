"""PII patterns and features: strict formats, high-recall candidate patterns and candidate feature extraction."""

from __future__ import annotations

from dockline.functions.expressions import comma_separated, quoted
from dockline.llm.expressions import let
from dockline.llm.spans import Pattern

KINDS = ("email", "ip", "card", "phone")

# Context keywords that typically precede PII, and those that precede numbers that only resemble PII.
PII_KEYWORDS = (
    "address",
    "amex",
    "call",
    "card",
    "cell",
    "client",
    "contact",
    "credit",
    "debit",
    "email",
    "fax",
    "host",
    "ip",
    "login",
    "mail",
    "mastercard",
    "mobile",
    "phone",
    "reach",
    "tel",
    "telefon",
    "telephone",
    "visa",
    "whatsapp",
)
NON_PII_KEYWORDS = (
    "batch",
    "build",
    "chapter",
    "doi",
    "ean",
    "id",
    "install",
    "invoice",
    "isbn",
    "item",
    "model",
    "order",
    "part",
    "ref",
    "release",
    "section",
    "serial",
    "sku",
    "ticket",
    "timestamp",
    "total",
    "tracking",
    "version",
)


def extract_digits(value: str) -> str:
    """Return SQL that strips all non-digit characters from a string."""
    return f"regexp_replace({value}, '[^0-9]+', '')"


def luhn_remainder(value: str) -> str:
    """Return SQL for the Luhn sum of a string's digits, modulo 10. The result is 0 for a valid card number."""
    weighted_digit = (
        "if(place % 2 = 0, int(digit), array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(digit)])"
    )
    terms = f"transform(reverse(regexp_extract_all({value}, '[0-9]', 0)), (digit, place) -> {weighted_digit})"
    return f"aggregate({terms}, 0, (so_far, term) -> (so_far + term) % 10)"


def _has_digit_count(value: str, min_digits: int, max_digits: int) -> str:
    return f"{extract_digits(value)} RLIKE '^[0-9]{{{min_digits},{max_digits}}}$'"


def _has_valid_octets(value: str) -> str:
    return f"forall(split({value}, '[.]'), octet -> coalesce(try_cast(octet AS int) <= 255, false))"


# Possessive quantifiers and lookbehinds give the same matches as the naive patterns, in linear time and without recursion.
_MAILBOX = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_EMAIL = rf"{_MAILBOX}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_DOTTED_QUAD = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_DIGIT = "[0-9]"

STRICT_FORMATS = (
    Pattern("email", _EMAIL, needs="@"),
    Pattern("ip", _DOTTED_QUAD, _has_valid_octets("hit.value"), needs=_DIGIT),
    Pattern(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        f"{_has_digit_count('hit.value', 14, 19)} AND {luhn_remainder('hit.value')} = 0",
        needs=_DIGIT,
    ),
    Pattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _has_digit_count("hit.value", 10, 15),
        needs=_DIGIT,
    ),
)

_AT = r"(?: ?[\[({]at[\])}] ?| ?@ ?)"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_CARD_GROUPS = (
    r"[0-9]{4}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}|[0-9]{6}\1[0-9]{4,5})"
)
_AREA_AND_NUMBER = r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\)|[0-9]{2,5})[ ./-]?[0-9]{3,4}[ .-]?[0-9]{3,4}"
_SHORT_GROUPS = r"\+?[0-9]{1,4}(?:[ .-][0-9]{1,4}){2,5}"
CANDIDATE_PATTERNS = (
    Pattern(
        "email",
        rf"(?i){_MAILBOX}{_AT}[a-z0-9-]++(?:{_DOT}[a-z0-9-]++)++",
        needs=r"[@\[({]",
    ),
    Pattern("ip", _DOTTED_QUAD, needs=_DIGIT),
    Pattern("ip", r"(?<![0-9])[0-9]{1,3}(?:\[\.\][0-9]{1,3}){3}", needs=_DIGIT),
    Pattern(
        "ip",
        r"(?i)(?<![0-9a-z:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}(?![0-9a-z])",
        needs=":",
    ),
    Pattern("card", f"(?<![0-9]){_CARD_GROUPS}(?![0-9])", needs=_DIGIT),
    Pattern("phone", f"(?<![0-9]){_AREA_AND_NUMBER}(?![0-9])", needs=_DIGIT),
    Pattern(
        "phone",
        f"(?<![0-9]){_SHORT_GROUPS}(?![0-9])",
        _has_digit_count("hit.value", 8, 15),
        needs=_DIGIT,
    ),
)


def features(candidate: str) -> str:
    """Return SQL for the feature vector that describes a candidate's format and context."""
    value, before, after = (
        f"{candidate}.{field}" for field in ("value", "before", "after")
    )

    def matches_regex(text: str, regex: str) -> str:
        return f"int({text} RLIKE {quoted(regex)})"

    def follows_keyword(keywords: tuple[str, ...]) -> str:
        return matches_regex(
            before, rf"(?i)\b(?:{'|'.join(keywords)})\b\W*(?:\w+\W+){{0,2}}\z"
        )

    format_features = [
        *(f"int({candidate}.kind = '{kind}')" for kind in KINDS),
        *(
            f"length({value}) - length(replace({value}, '{char}', ''))"
            for char in "+(.-: "
        ),
        f"length({value})",
        f"length({extract_digits(value)})",
        "size(groups)",
        *(
            f"coalesce({group_length}, 0)"
            for group_length in (
                "get(groups, 0)",
                "try_element_at(groups, -1)",
                "array_max(groups)",
            )
        ),
        f"int({luhn_remainder(value)} = 0)",
        f"int({_has_valid_octets(value)})",
        matches_regex(value, "^0"),
        matches_regex(value, "[A-Za-z]{2}$"),
        matches_regex(value, r"(?:^|\D)(?:19|20)\d\d(?:$|\D)"),
    ]
    context_features = [
        follows_keyword(PII_KEYWORDS),
        follows_keyword(NON_PII_KEYWORDS),
        matches_regex(before, r"(?:[\w#$€£]|\w[.,/-])\z"),
        matches_regex(after, r"^(?:\w|[.,/-]\d| ?(?:USD|EUR|km|bytes)\b)"),
    ]
    return let(
        f"array({comma_separated(f'double({feature})' for feature in format_features + context_features)})",
        groups=f"transform(regexp_extract_all({value}, '[0-9]+', 0), run -> length(run))",
    )
