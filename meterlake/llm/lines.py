"""Taking texts apart at line feeds and putting them together again, with built-in functions only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.columns import AliasedFrame, digest, let


def has_word(line: Column) -> Column:
    """Whether a line holds anything but ASCII white space."""
    return F.ltrim(line, F.lit(string.whitespace)) != ""


def explode_lines(
    docs: AliasedFrame, *further: str, **per_document: Column
) -> DataFrame:
    """A row per line with a word: ``doc_id``, ``doc_key``, ``line_no`` from 0, ``line`` and its ``line_key``.

    The ``further`` columns go into the ``doc_key``; those in ``per_document`` are computed before the split.
    """
    keyed = docs.keyed(*further).withColumns({"doc_id": docs["doc_id"], **per_document})
    lines = keyed.select(
        "*", F.posexplode(F.split(docs.text, "\n")).alias("line_no", "line")
    )
    return lines.filter(has_word(F.col("line"))).withColumn(
        "line_key", digest(F.col("line"))
    )


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """``text`` without the lines of the given numbers. With none given it stays as it is, even if null."""

    def remaining(lines: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers)
        return F.array_join(F.transform(numbers, lambda number: lines[number]), "\n")

    return F.when(
        F.size(line_numbers) > 0, let(F.split(text, "\n"), remaining)
    ).otherwise(text)
