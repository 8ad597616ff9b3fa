"""Align the tokens that two tokenizers produce for the same text, for cross-vocabulary distillation.

The byte offsets at which both tokenizers end a token split a text into *groups*: the shortest runs of A tokens and
B tokens that decode to the same bytes. A text's ``alignment`` lists them in order, each group's A tokens before its
B tokens, as little-endian 32-bit integers: twice the id, plus 1 for a B token. Texts are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from meterlake.llm.batches import (
    binary_array,
    unpack_binary_array,
    list_array,
    unpack_list_array,
    apply_text_udf,
    broadcast_by_value,
    struct_array,
    iter_text_slices,
)
from meterlake.llm.byte_tokenizers import ByteTokenizer, encode_with_tokenizers
from meterlake.llm.columns import AliasedFrame
from meterlake.llm.scratch import ScratchSpace
from meterlake.llm.shared_cuts import find_group_bounds
from meterlake.session import setting

_CODE_DTYPE = np.dtype("<i4")
# Encoding more text at once benefits more from repeated words, but needs more memory per task.
_ENCODING_BYTES = 9 << 20


class AlignmentGroups(NamedTuple):
    """Unpacked alignments. ``runs`` holds offsets into ``ids``, alternating between each group's A and B tokens.

    Text ``i`` has the groups from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    ids: np.ndarray
    runs: np.ndarray
    bounds: np.ndarray

    @classmethod
    def unpack(cls, alignments: pa.Array) -> AlignmentGroups:
        """Unpack an ``alignment`` column into groups. Every text starts with an A token and ends with a B token."""
        codes, bounds = unpack_binary_array(alignments, _CODE_DTYPE)
        runs = np.flatnonzero(
            np.diff((codes & 1).astype(bool), prepend=True, append=False)
        )
        return cls(codes >> 1, runs, np.searchsorted(runs, bounds) // 2)


def _token_end_offsets(ids: np.ndarray, tokenizer: ByteTokenizer) -> np.ndarray:
    return np.cumsum(pc.binary_length(tokenizer.token_bytes).to_numpy()[ids])


def _encode_alignments(
    a_tokens: pa.ListArray,
    b_tokens: pa.ListArray,
    first: ByteTokenizer,
    second: ByteTokenizer,
) -> pa.Array:
    (a_ids, a_bounds), (b_ids, b_bounds) = unpack_list_array(
        a_tokens
    ), unpack_list_array(b_tokens)
    a_groups, b_groups = find_group_bounds(
        _token_end_offsets(a_ids, first), _token_end_offsets(b_ids, second), a_bounds
    )
    codes = np.empty(len(a_ids) + len(b_ids), _CODE_DTYPE)
    codes[np.arange(len(a_ids)) + np.repeat(b_groups[:-1], np.diff(a_groups))] = (
        2 * a_ids
    )
    codes[np.arange(len(b_ids)) + np.repeat(a_groups[1:], np.diff(b_groups))] = (
        2 * b_ids + 1
    )
    return binary_array(codes, a_bounds + b_bounds).cast(pa.binary())


def align_tokens(
    docs: DataFrame, first: ByteTokenizer, second: ByteTokenizer
) -> DataFrame:
    """Replace each row's ``text`` with its token ``alignment``. Tokenizer A is ``first`` and B is ``second``.

    Both tokenizers encode the text with a leading space and treat special token strings as plain text. The alignment
    is empty if the text is null or empty, or does not round-trip through both tokenizers. Texts are never truncated,
    and duplicate rows get identical results. Empty input gives empty output. Other columns are passed through,
    except an existing ``alignment`` column, which is overwritten.
    """
    aliased = AliasedFrame(docs)
    text_col = aliased.alias("text")
    tokenizers = broadcast_by_value(docs.sparkSession, (first, second))

    def align_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_slices(batch[text_col], _ENCODING_BYTES)
        ):
            a_tokens, b_tokens = encode_with_tokenizers(
                rows[text_col], *tokenizers.value
            )
            for chunk in iter_text_slices(rows[text_col]):
                alignments = _encode_alignments(
                    a_tokens[chunk], b_tokens[chunk], *tokenizers.value
                )
                yield rows[chunk].append_column("alignment", alignments).drop_columns(
                    text_col
                )

    schema = StructType(
        [*aliased.rows.drop(text_col).schema, StructField("alignment", BinaryType())]
    )
    return aliased.restore(
        aliased.rows.mapInArrow(align_texts, schema), alignment=F.col("alignment")
    )


@contextmanager
def stored_alignments(
    docs: DataFrame, first: ByteTokenizer, second: ByteTokenizer
) -> Iterator[DataFrame]:
    """Materialize :func:`align_tokens` for the duration of a ``with`` block, so each text is encoded only once.

    An alignment is about three times the size of its text, so this uses stronger compression and smaller batches.
    """
    with (
        setting(docs.sparkSession, "spark.sql.parquet.compression.codec", "zstd"),
        setting(docs.sparkSession, "spark.sql.parquet.columnarReaderBatchSize", "256"),
        setting(docs.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", "8m"),
        ScratchSpace() as scratch,
    ):
        yield scratch.table(align_tokens(docs, first, second))


def token_groups(alignment: Column) -> Column:
    """Decode an ``alignment`` into an array of groups, each with its ``a_ids`` and ``b_ids``."""

    def unpack_groups(alignments: pa.Array) -> pa.ListArray:
        ids, runs, bounds = AlignmentGroups.unpack(alignments)
        id_lists = list_array(ids, runs)
        return list_array(
            struct_array(a_ids=id_lists[::2], b_ids=id_lists[1::2]), bounds
        )

    return apply_text_udf(
        unpack_groups, "array<struct<a_ids array<int>, b_ids array<int>>>", alignment
    )


def groups_digest(alignment: Column) -> Column:
    """Return the hex SHA-256 of an ``alignment`` serialized as ``a1,a2|b1;a3|b2,b3``, or "" if it has no tokens."""

    def digest_groups(alignments: pa.Array) -> list[str]:
        ids, runs, bounds = AlignmentGroups.unpack(alignments)
        encoded_ids = pa.array(ids).dictionary_encode()
        id_strings = pc.binary_join_element_wise(
            encoded_ids.dictionary.cast(pa.string()), ",", ""
        )
        serialized, starts = unpack_binary_array(id_strings.take(encoded_ids.indices))
        serialized, run_ends = serialized.copy(), starts[runs]
        serialized[run_ends[1::2] - 1], serialized[run_ends[2::2] - 1] = b"|;"
        spans = pairwise(run_ends[2 * bounds].tolist())
        return [
            (
                hashlib.sha256(serialized[start : end - 1]).hexdigest()
                if start < end
                else ""
            )
            for start, end in spans
        ]

    return apply_text_udf(digest_groups, "string", alignment)
