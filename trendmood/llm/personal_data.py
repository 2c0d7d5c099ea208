"""Detect PII (email addresses, IP addresses, card numbers and phone numbers) using built-in Spark functions."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendmood.llm.frames import let
from trendmood.llm.spans import find_spans, empty_spans

# Letters, marks and digits of any script.
TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class Detector:
    """Detects matches of ``pattern`` that pass ``is_valid``, using the cheaper ``clue`` regex to prefilter texts.

    Matches that fail validation are discarded and are not searched for shorter matches.
    """

    kind: str
    clue: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda _: F.lit(True)

    def spans(self, text: Column) -> Column:
        valid_spans = F.filter(
            find_spans(text, self.pattern, self.kind),
            lambda span: self.is_valid(span["value"]),
        )
        return F.when(text.rlike(self.clue), valid_spans).otherwise(empty_spans())


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _passes_luhn(digits: Column) -> Column:
    # Digit sum of 2 * d for each digit d from 0 to 9.
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])

    def add_digit(acc: Column, pos_from_right: Column) -> Column:
        digit = F.substring(digits, -pos_from_right, 1).cast("int")
        return acc + F.when(pos_from_right % 2 == 0, doubled[digit]).otherwise(digit)

    return (
        F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit) % 10
        == 0
    )


def _is_card_number(value: Column) -> Column:
    return let(
        _extract_digits(value),
        lambda digits: F.when(
            F.length(digits).between(16, 19), _passes_luhn(digits)
        ).otherwise(False),
    )


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


# Matches are anchored to the start of a character run or the end of the previous match, and never backtrack.
# This gives the same results as the naive patterns, but in linear time and without recursion on long runs.
BASE_DETECTORS = (
    Detector(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector("ip", r"\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    Detector(
        "card", r"[0-9][\x20-]?[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number
    ),
    Detector("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)
# The base patterns merge a card or phone number with an adjacent space-separated number, which then fails validation.
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "listed_card",
        "[0-9]{16}",
        r"(?<=[0-9] )[0-9]{16,}+|(?<![0-9])[0-9]{16,}+(?= [0-9])",
        _is_card_number,
    ),
    Detector(
        "listed_phone",
        r"\+[0-9]",
        r"\+[0-9][\x20().0-9-]{6,24}?[0-9](?=\.? (?:[0-9]{16}|[0-9]{1,3}(?:\.[0-9]{1,3}){3}))",
        _is_phone_number,
    ),
)


def build_entity_detector(names: Sequence[str], kind: str = "name") -> Detector:
    """Build a case-insensitive, whole-word detector for a list of terms such as names or diagnoses."""
    alternation = (
        "|".join(map(re.escape, sorted(filter(None, names), key=len, reverse=True)))
        or "(?!)"
    )
    pattern = f"(?iu)(?<!{TERM_CHARACTER})(?:{alternation})(?!{TERM_CHARACTER})"
    return Detector(kind, pattern, pattern)


def find_mentions(text: Column, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """Return all detected spans, ordered by detector and then by start offset. Spans of different kinds may overlap."""
    return F.concat(*(detector.spans(text) for detector in detectors))
