"""Splitting and strict parsing of delimited text.

Spark's casts accept ``" 5"``, ``1d``, ``NaN`` and a bare year. Such values indicate a faulty meter feed,
so every cast here is guarded by a regex and returns null for input that does not match.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats for timestamps, numbers and integers.
TIME_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?(?: UTC)?\z"
NUMBER_PATTERN = r"^[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

ASCII_WHITE_SPACE = " \t\n\v\f\r"


def split_all(text: Column, separator: str) -> Column:
    """Split on a literal separator, keeping empty fields. Quotes are treated as ordinary characters."""
    return F.split(text, re.escape(separator))


def split_fields(text: Column, separator: str) -> Column:
    """Split a line into fields, dropping trailing empty ones. Null or empty input returns an empty array."""
    trimmed = F.when(
        text.endswith(separator), F.rtrim(text, F.lit(separator))
    ).otherwise(text)
    return F.when(trimmed != "", split_all(trimmed, separator)).otherwise(
        F.array().cast("array<string>")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.ffffff][ UTC]`` as a UTC timestamp, or return null if invalid."""
    with_zone = F.when(text.endswith(" UTC"), text).otherwise(
        F.concat(text, F.lit("Z"))
    )
    return F.when(text.rlike(TIME_PATTERN), with_zone.try_cast("timestamp"))


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double, or return null if invalid."""
    number = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer, or return null if invalid."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def int_or_default(text: Column, default: int = -1) -> Column:
    """Parse ``text`` with :func:`parse_integer`, falling back to ``default`` if invalid."""
    return F.coalesce(parse_integer(text), F.lit(default))


def strip_trailing_space(text: Column) -> Column:
    """Strip trailing ASCII whitespace from ``text``."""
    has_trailing_space = F.right(text, F.lit(1)).isin(*ASCII_WHITE_SPACE)
    return F.when(
        has_trailing_space, F.rtrim(text, F.lit(ASCII_WHITE_SPACE))
    ).otherwise(text)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def empty_if_null(text: Column) -> Column:
    """Replace nulls with an empty string."""
    return F.coalesce(text, F.lit(""))


def needs_quoting(text: Column, separator: str) -> Column:
    """Check whether ``text`` contains the separator or a line break, and so cannot be written unquoted."""
    # Searching bytes is about twice as fast as searching strings, and gives the same result for UTF-8.
    return reduce(
        or_,
        (
            F.contains(text.cast("binary"), F.lit(delimiter.encode()))
            for delimiter in (separator, "\n", "\r")
        ),
    )


def name_token(name: Column, separator: str, position: int = 3) -> Column:
    """Return the token at the 1-based ``position`` in a file name or request URL, or null if missing or empty."""
    return null_if_empty(F.split_part(name, F.lit(separator), F.lit(position)))


def matches_glob(path: Column, pattern: str) -> Column:
    """Check whether ``path`` matches a glob pattern, where ``*`` matches any sequence of non-slash characters."""
    return path.rlike(
        "^" + "[^/]*".join(re.escape(part) for part in pattern.split("*")) + r"\z"
    )


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none is true."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as a comma-separated string."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in cases.items())
    )
