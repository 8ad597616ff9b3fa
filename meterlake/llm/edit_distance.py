"""Edit distance up to a small limit, and cheap necessary conditions for it, as built-in column expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.llm.columns import let

# The band of 2 * limit + 1 cells and a carry must fit a signed 64-bit number.
MAX_LIMIT = 30
_CHARACTER_BYTES = 4


def encode_utf32(text: Column) -> Column:
    """``text`` in UTF-32, where a substring is found without reading the characters before it."""
    return F.encode(text, "UTF-32")


def utf32_length(characters: Column) -> Column:
    """The number of characters in a :func:`fixed_width` text."""
    return F.shiftright(F.length(characters), 2)


def utf32_substring(
    characters: Column, start: Column, count: Column | int = 1
) -> Column:
    """``count`` characters of a :func:`fixed_width` text from ``start`` on, counted from 0."""
    return characters.substr(
        _CHARACTER_BYTES * start + 1, _CHARACTER_BYTES * F.lit(count)
    )


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def _code_points(text: Column) -> Column:
    return F.transform(
        F.when(text == "", F.array()).otherwise(F.split(text, "")), F.ascii
    )


def character_parity(text: Column) -> Column:
    """64 bits that tell which characters occur an odd number of times. One edit flips at most two of them."""
    return F.aggregate(
        _code_points(text),
        F.lit(0).cast("long"),
        lambda bits, code: bits.bitwiseXOR(_bit_mask(code)),
    )


def alphabet_projections(text: Column, limit: int) -> Column:
    """Hashes of ``text`` reduced to each of ``2 * limit + 1`` disjoint parts of the alphabet.

    An edit touches at most two parts, so texts within ``limit`` edits agree in at least one of the hashes.
    Characters are dealt to the parts by the remainder of their code point, so every script fills all parts.
    """
    parts = 2 * limit + 1

    def projection(codes: Column, part: int) -> Column:
        return F.xxhash64(F.filter(codes, lambda code: code % parts == part))

    return let(
        _code_points(text),
        lambda codes: F.array(*(projection(codes, part) for part in range(parts))),
    )


def _longest(most: Column, agree: Callable[[Column], Column]) -> Column:
    """The greatest count up to ``most`` for which two texts ``agree``, by binary search."""

    def try_step(count: Column, step: Column) -> Column:
        return (
            F.when(count + step > most, count)
            .when(agree(count + step), count + step)
            .otherwise(count)
        )

    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(29))]), F.lit(0), try_step
    )


def _strip_common_affixes(left: Column, right: Column) -> Column:
    """Both texts without the start and the end that they have in common, which leaves their distance as it is."""
    shorter = F.least(utf32_length(left), utf32_length(right))

    def same_start(count: Column) -> Column:
        return utf32_substring(left, F.lit(0), count) == utf32_substring(
            right, F.lit(0), count
        )

    def same_end(count: Column) -> Column:
        return utf32_substring(
            left, utf32_length(left) - count, count
        ) == utf32_substring(right, utf32_length(right) - count, count)

    def between(start: Column, end: Column) -> Column:
        return F.array(
            *(
                utf32_substring(side, start, utf32_length(side) - start - end)
                for side in (left, right)
            )
        )

    def past(start: Column) -> Column:
        return let(_longest(shorter - start, same_end), lambda end: between(start, end))

    return let(_longest(shorter, same_start), past)


def _banded_distance(left: Column, right: Column, limit: int) -> Column:
    """The bit-vector recurrence of Myers (1999) on a diagonal band, after Hyyrö (2003).

    Bit ``k`` is the cell ``k - limit`` rows below the main diagonal. ``rises`` and ``falls`` mark where a
    column of the distance table goes up or down by one. The distance is tracked along the diagonal that ends
    in the last cell: it grows by one in each column where that diagonal is not ``level``.
    """
    band = (1 << (2 * limit + 1)) - 1
    above_diagonal = (1 << limit) - 1
    surplus = utf32_length(left) - utf32_length(right)

    def state(rises: Column, falls: Column, distance: Column) -> Column:
        vectors = rises.cast("long").alias("rises"), falls.cast("long").alias("falls")
        return F.struct(*vectors, distance.alias("distance"))

    def step(before: Column, column: Column) -> Column:
        rises, falls = before["rises"], before["falls"]
        rows = [column + (bit - limit) for bit in range(2 * limit + 1)]
        hits = [
            F.when(
                (row >= 0)
                & (utf32_substring(left, row) == utf32_substring(right, column)),
                1 << bit,
            ).otherwise(0)
            for bit, row in enumerate(rows)
        ]

        def level_cells(matches: Column) -> Column:
            carried = (matches.bitwiseAND(rises) + rises).bitwiseXOR(rises)
            return carried.bitwiseOR(matches).bitwiseOR(falls).bitwiseAND(band)

        def advanced(level: Column) -> Column:
            grows = falls.bitwiseOR(F.bitwise_not(level.bitwiseOR(rises)))
            below = F.shiftright(level, 1)
            return state(
                rises.bitwiseAND(level)
                .bitwiseOR(F.bitwise_not(below.bitwiseOR(grows)))
                .bitwiseAND(band),
                below.bitwiseAND(grows),
                before["distance"] + 1 - F.getbit(level, surplus + limit),
            )

        level = let(reduce(Column.bitwiseOR, hits).cast("long"), level_cells)
        is_settled = (before["distance"] > limit) | (column == utf32_length(right))
        return F.when(is_settled, before).otherwise(let(level, advanced))

    start = state(F.lit(band ^ above_diagonal), F.lit(above_diagonal), F.abs(surplus))
    return F.aggregate(F.sequence(F.lit(0), utf32_length(right)), start, step)[
        "distance"
    ]


def edit_distance_within(left: Column, right: Column, limit: int) -> Column:
    """The Levenshtein distance of two texts in code points, or ``limit + 1`` if it is greater than ``limit``."""
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(f"the limit must be between 0 and {MAX_LIMIT}")
    middles = let(
        F.array(encode_utf32(left), encode_utf32(right)),
        lambda texts: _strip_common_affixes(texts[0], texts[1]),
    )
    return F.least(
        let(middles, lambda rests: _banded_distance(rests[0], rests[1], limit)),
        F.lit(limit + 1),
    )
