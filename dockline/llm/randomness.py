"""SQL expressions that test whether a string was drawn uniformly at random from the alphabet of its encoding."""

from __future__ import annotations

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from dockline.functions.expressions import comma_separated, quoted
from dockline.llm.expressions import let

# Alphabets used to encode keys and tokens, smallest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_letters,
    "base64": digits + ascii_letters + "+/",
    "base64url": digits + ascii_letters + "-_",
}
# Character classes whose frequencies in words and identifiers differ from random. The last is a catch-all.
SYMBOL_CLASSES = ("[0-9]", "[AEIOUaeiou]", "[B-DF-HJ-NP-TV-Z]", "[^0-9A-Zaeiou]")
MIN_P_VALUE = "1e-300"


def infer_alphabet(value: str) -> str:
    """Build SQL for the smallest alphabet that contains every character of ``value``, or null if none does."""
    when_clauses = (
        f"WHEN translate({value}, {quoted(alphabet)}, '') = '' THEN {quoted(alphabet)}"
        for alphabet in ALPHABETS.values()
    )
    return f"CASE {' '.join(when_clauses)} END"


def p_value(value: str, alphabet: str) -> str:
    """Build SQL for the p-value under the null hypothesis that ``value`` is random.

    Combines four tests with Fisher's method. The tests use large-sample approximations and aren't fully
    independent, so the result is approximate.
    """
    tests = (
        _symbol_uniformity_test(value, alphabet),
        _class_uniformity_test(value, alphabet),
        _runs_test(),
        _serial_correlation_test(),
    )
    return let(
        "exp(-surprise) * (1 + surprise + pow(surprise, 2) / 2 + pow(surprise, 3) / 6)",
        n=f"double(length({value}))",
        k=f"double(length({alphabet}))",
        symbols=f"transform(split({value}, ''), symbol -> instr({alphabet}, symbol) - 1)",
        surprise=" + ".join(f"-ln(greatest({test}, {MIN_P_VALUE}))" for test in tests),
    )


def _symbol_uniformity_test(value: str, alphabet: str) -> str:
    """Build a chi-squared test on the frequencies of individual symbols."""
    sum_of_squares = _array_sum(
        f"transform(split({alphabet}, ''), symbol -> pow(n - length(replace({value}, symbol, '')), 2))"
    )
    return _chi_squared_tail(f"k * {sum_of_squares} / n - n", "k - 1")


def _class_uniformity_test(value: str, alphabet: str) -> str:
    """Build a chi-squared test on symbol classes, which retains power when a string is shorter than its alphabet."""
    cells = comma_separated(
        f"struct(regexp_count({value}, {class_regex}) AS seen, n * regexp_count({alphabet}, {class_regex}) / k AS due)"
        for class_regex in map(quoted, SYMBOL_CLASSES)
    )
    statistic = _array_sum(
        "transform(cells, cell -> pow(cell.seen - cell.due, 2) / cell.due)"
    )
    return let(
        _chi_squared_tail(statistic, "size(cells) - 1"),
        cells=f"filter(array({cells}), cell -> cell.due > 0)",
    )


def _runs_test() -> str:
    """Build a runs test on the alphabet's lower and upper halves. Random symbols switch halves 50% of the time."""
    transitions = _array_sum(
        _map_adjacent_pairs("int((2 * symbol < k) != (2 * previous < k))")
    )
    return f"2 * {_normal_tail(f'abs(2 * {transitions} - (n - 1)) / sqrt(n - 1)')}"


def _serial_correlation_test() -> str:
    """Build a lag-1 autocorrelation test, using the known mean and variance."""
    sum_of_products = _array_sum(
        _map_adjacent_pairs("(symbol - (k - 1) / 2) * (previous - (k - 1) / 2)")
    )
    return f"2 * {_normal_tail(f'abs(12 * {sum_of_products} / (k * k - 1)) / sqrt(n - 1)')}"


def _map_adjacent_pairs(term: str) -> str:
    current, previous = (
        f"slice(symbols, {start}, size(symbols) - 1)" for start in (2, 1)
    )
    return f"zip_with({current}, {previous}, (symbol, previous) -> {term})"


def _array_sum(terms: str) -> str:
    return f"aggregate({terms}, 0D, (so_far, term) -> so_far + term)"


def _chi_squared_tail(statistic: str, dof: str) -> str:
    """Build SQL for the chi-squared upper-tail probability, using the Wilson-Hilferty cube-root approximation."""
    variance = f"(2 / (9 * ({dof})))"
    return _normal_tail(
        f"(cbrt(({statistic}) / ({dof})) - 1 + {variance}) / sqrt({variance})"
    )


def _normal_tail(z_score: str) -> str:
    """Build SQL for the standard normal upper tail, using the logistic approximation of Bowling et al. (2009)."""
    return let("1 / (1 + exp(1.5976D * z + 0.07056D * z * z * z))", z=z_score)
