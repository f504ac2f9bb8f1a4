"""Column expressions for pattern-based detection of direct identifiers (PII) in text."""

from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.llm.columns import let, prefix_scan

SPANS_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, kind: string, value: string>>"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
        weighted = F.transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
        checksum = F.aggregate(
            weighted, F.lit(0), lambda acc, n: acc + n - 9 * (n > 9).cast("int")
        )
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), passes_luhn)


def _is_ip(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


class _IdentifierFormat(NamedTuple):
    pattern: str
    is_valid: Callable[[Column], Column]
    normal_form: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and avoid stack overflows on long runs of letters or digits.
IDENTIFIER_FORMATS = {
    "email": _IdentifierFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        F.lower,
    ),
    "ip": _IdentifierFormat(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip, lambda value: value
    ),
    "card": _IdentifierFormat(r"[0-9](?:[\x20-]?[0-9])++", _is_card, _extract_digits),
    "phone": _IdentifierFormat(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        _extract_digits,
    ),
}


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches, each with ``start``, ``end`` and ``value``.

    Offsets are in code points, computed from the lengths of the matches and the gaps between them.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            matches,
            prefix_scan(lengths, add),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


def _find_spans_by_kind(text: Column, kind: str) -> Column:
    fmt = IDENTIFIER_FORMATS[kind]
    return F.transform(
        F.filter(
            find_matches(text, fmt.pattern), lambda match: fmt.is_valid(match["value"])
        ),
        lambda match: F.struct(
            match["start"],
            F.lit(list(IDENTIFIER_FORMATS).index(kind)),
            match["end"],
            F.lit(kind),
            fmt.normal_form(match["value"]),
        ),
    ).cast(SPANS_SCHEMA)


def find_identifier_spans(text: Column) -> Column:
    """Find email addresses, IPv4 addresses, card numbers and phone numbers in ``text``.

    Spans follow ``SPANS_SCHEMA`` and are sorted by ``start``, then by the ``rank`` of their kind.
    ``value`` is normalized, so it does not depend on formatting. Each kind is matched separately,
    so spans may overlap. Matches that fail validation are dropped entirely. Null text yields an
    empty array.
    """
    spans = F.sort_array(
        F.concat(*(_find_spans_by_kind(text, kind) for kind in IDENTIFIER_FORMATS))
    )
    return F.when(text.rlike("[0-9@]"), spans).otherwise(F.array().cast(SPANS_SCHEMA))
