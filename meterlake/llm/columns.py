"""Shared column expressions for the text operators, and input aliasing to avoid column name collisions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]"


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def digest(*values: Column) -> Column:
    """Return a non-null 16-byte hash of ``values``, wide enough to make accidental collisions negligible."""
    hash_inputs = [*(value.isNull() for value in values), *values]
    # Set the top bit so that each half is always 16 hex digits long.
    halves = [
        F.hex(F.xxhash64(F.lit(salt), *hash_inputs).bitwiseOR(-(1 << 63)))
        for salt in range(2)
    ]
    return F.coalesce(F.unhex(F.concat(*halves)), F.lit(b""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per element inside a higher-order function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def document_sort_key(*extra_cols: str) -> Column:
    """Build a sort key that orders by ``doc_id`` (nulls last), then ``doc_key`` and ``extra_cols``."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc_key", *extra_cols
    )


class AliasedFrame:
    """Wraps a DataFrame with positional column aliases to avoid collisions with an operator's internal columns."""

    def __init__(self, rows: DataFrame) -> None:
        self._names = rows.columns
        self.aliases = [f"carried_{index}" for index in range(len(self._names))]
        self.rows = rows.toDF(*self.aliases)

    def alias(self, name: str) -> str:
        """Return the internal alias of an input column, matched case-insensitively."""
        for original_name, alias in zip(self._names, self.aliases):
            if original_name.lower() == name.lower():
                return alias
        raise ValueError(f"the input needs a column named {name}")

    def __getitem__(self, name: str) -> Column:
        return F.col(self.alias(name))

    @property
    def text(self) -> Column:
        """The ``text`` column with nulls replaced by empty strings."""
        return F.coalesce(self["text"], F.lit(""))

    def keyed(self, *extra_cols: str) -> DataFrame:
        """Add a ``doc_key`` column that hashes ``doc_id``, ``extra_cols`` and ``text``."""
        return self.rows.withColumn(
            "doc_key", digest(*(self[name] for name in ("doc_id", *extra_cols, "text")))
        )

    def restore(self, df: DataFrame, **results: Column) -> DataFrame:
        """Select the input columns left in ``df`` under their original names, adding or overwriting ``results``."""
        columns, pending = [], dict(results)
        for name, alias in zip(self._names, self.aliases):
            if name.lower() in pending:
                columns.append(pending.pop(name.lower()).alias(name.lower()))
            elif name.lower() not in results and alias in df.columns:
                columns.append(F.col(alias).alias(name))
        return df.select(
            *columns, *(value.alias(name) for name, value in pending.items())
        )
