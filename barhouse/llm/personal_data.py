"""Regex patterns and validators for detecting personally identifiable information (PII).

The patterns are written so that the JVM matches them in linear time and without recursion:
quantifiers are possessive, and a match cannot start inside a run where an earlier attempt failed.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from barhouse.llm.spans import find_match_spans


class EntityKind(NamedTuple):
    """A PII entity type. `clue` is a substring prefilter: texts without it skip the regex."""

    name: str
    pattern: str
    clue: str = ""
    is_valid: Callable[[Column], Column] = isnotnull
    canonical: Callable[[Column], Column] = lower


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _passes_luhn(value: Column) -> Column:
    digits = split(reverse(_extract_digits(value)), "").cast("array<int>")
    weighted = transform(digits, lambda digit, i: digit * (1 + i % 2))
    checksum = aggregate(
        weighted, lit(0), lambda acc, n: acc + n - 9 * (n > 9).cast("int")
    )
    return checksum % 10 == 0


def _has_phone_length(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


EMAIL = EntityKind(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    clue="@",
)
IP_ADDRESS = EntityKind(
    "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", ".", _has_valid_octets
)
# Matches a complete run of 14 to 19 digits, optionally separated by single spaces or hyphens.
CARD = EntityKind(
    "card",
    r"[0-9](?<![0-9][ -]?[0-9])(?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    is_valid=_passes_luhn,
    canonical=_extract_digits,
)
PHONE = EntityKind(
    "phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", _has_phone_length, _extract_digits
)

ENTITY_KINDS = (EMAIL, IP_ADDRESS, CARD, PHONE)


def listed(name: str, entities: Iterable[str]) -> EntityKind:
    """Build a case-insensitive entity kind from words or phrases, such as names or diagnoses."""
    alternatives = sorted(
        map(re.escape, filter(None, entities)), key=len, reverse=True
    ) or ["(?!)"]
    return EntityKind(
        name,
        rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{'|'.join(alternatives)})(?![\p{{L}}\p{{N}}])",
    )


def find_entity_spans(
    text: Column, kinds: Sequence[EntityKind] = ENTITY_KINDS
) -> Column:
    """Return the spans of all valid matches, sorted by `start` and then by the kind's `order`.

    Each span also has its `kind` and `entity`, a canonical key shared by all spellings of a value.
    Matches of the same kind never overlap, and a match that fails validation is not rescanned.
    """

    def find_kind_spans(order: int, kind: EntityKind) -> Column:
        valid_matches = F.filter(
            find_match_spans(text, kind.pattern),
            lambda match: kind.is_valid(match["value"]),
        )
        spans = transform(
            valid_matches,
            lambda match: struct(
                match["start"].alias("start"),
                lit(order).alias("order"),
                match["end"].alias("end"),
                lit(kind.name).alias("kind"),
                concat(lit(f"{kind.name}:"), kind.canonical(match["value"])).alias(
                    "entity"
                ),
            ),
        )
        return when(text.contains(kind.clue), spans).otherwise(array())

    return sort_array(
        concat(*(find_kind_spans(order, kind) for order, kind in enumerate(kinds)))
    )
