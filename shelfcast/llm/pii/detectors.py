"""Detectors for PII that is identifiable by format alone. These spans are always reported.

The patterns never restart inside a character run that failed to match and never backtrack, so
they run in linear time and constant stack space on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.llm.spans import find_matches


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from a string."""
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Return whether a string's digits pass the Luhn checksum used by payment cards."""

    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return F.when(index % 2 == 0, digit).otherwise(doubled)

    digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0).cast(
        "array<int>"
    )
    return (
        F.aggregate(F.transform(digits, luhn_term), F.lit(0), lambda acc, x: acc + x)
        % 10
        == 0
    )


def _has_valid_octets(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    return (F.length(extract_digits(value)) <= 19) & passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return F.length(extract_digits(value)).between(8, 15)


@dataclass(frozen=True)
class Detector:
    """Finds leftmost non-overlapping matches of `pattern` that pass the optional `valid` check.

    `clue` is a prefilter regex that must occur in every match.
    """

    kind: str
    pattern: str
    clue: str
    valid: Callable[[Column], Column] | None = None

    def find(self, text: Column, passes_prefilter: Column) -> Column:
        """Return the `find_matches` results that pass validation."""
        matches = find_matches(text, self.pattern, passes_prefilter)
        return (
            F.filter(matches, lambda match: self.valid(match["value"]))
            if self.valid
            else matches
        )


DIGIT = "[0-9]"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"

DETECTORS = (
    Detector(
        "email",
        rf"(?:(?<!{_EMAIL_LOCAL_CHAR})|\G){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Detector(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", DIGIT, _has_valid_octets
    ),
    Detector("card", r"[0-9](?:[\x20-]?[0-9]){15,}+", DIGIT, _is_card),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", DIGIT, _is_phone),
)
