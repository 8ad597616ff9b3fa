"""Tokenize conversations with a loss mask, and compute checksums to validate the resulting training data."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.batches import (
    map_to_rows,
    lists_to_numpy,
    iter_rows,
    broadcast_by_value,
)
from meterlake.llm.chat_template import ChatTemplate
from meterlake.llm.chat_tokenizers import ChatTokenizer
from meterlake.llm.scratch import materialize_for_application
from meterlake.operators.skew import join_dimension

# Conversations above this size, which far exceeds any context window, are split into multiple rows.
PART_BYTES = 1 << 20
_TURN_BYTES = 32
_ENCODED_SCHEMA = (
    "part long, formatted string, token_ids array<int>, loss_mask array<boolean>"
)


def mask_spans(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Flag tokens that overlap any span. Both inputs must be sorted ``(start, end)`` rows, for binary search."""
    spans = spans[spans[:, 0] < spans[:, 1]]
    starts = np.searchsorted(offsets[:, 1], spans[:, 0], "right")
    ends = np.searchsorted(offsets[:, 0], spans[:, 1], "left")
    n_bins = len(offsets) + 1
    return (
        np.cumsum(
            np.bincount(starts, minlength=n_bins) - np.bincount(ends, minlength=n_bins)
        )[:-1]
        > 0
    )


def _split_by_size(turns: DataFrame, part_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Return the turns of regular conversations (``section`` 0) and of oversized ones (bucketed by turn range)."""
    turns = turns.select(
        "conv_id",
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    turns = turns.withColumn("conversation", F.xxhash64("conv_id"))
    n_sections = F.ceil(F.sum(F.octet_length("text") + _TURN_BYTES) / part_bytes).alias(
        "sections"
    )
    turn = F.col("turn").cast("double")
    bounds_df = turns.groupBy("conversation").agg(
        n_sections, F.min(turn).alias("low"), F.max(turn).alias("high")
    )
    bounds_df = materialize_for_application(bounds_df.filter(F.col("sections") > 1))
    section = F.floor(
        F.col("sections") * (turn - F.col("low")) / (F.col("high") - F.col("low") + 1)
    )
    regular, oversized = (
        join_dimension(turns, bounds_df, ["conversation"], how)
        for how in ("left_anti", "inner")
    )
    return regular.withColumn("section", F.lit(0)), oversized.withColumn(
        "section", F.coalesce(section, "sections")
    )


def _chunk_turns(
    turns: Iterable[tuple[str, str]], max_size: int
) -> Iterator[list[tuple[str, str]]]:
    """Yield chunks of whole turns up to ``max_size``, since bucketing by turn range can leave sections skewed."""
    chunk, size = [], 0
    for role, text in turns:
        if chunk and size + len(text) + _TURN_BYTES > max_size:
            yield chunk
            chunk, size = [], 0
        chunk.append((role, text))
        size += len(text) + _TURN_BYTES
    yield chunk


def format_conversations(
    turns: DataFrame,
    tokenizer: ChatTokenizer,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    learn_to_end: bool = False,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render and tokenize conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, the ``formatted`` text, its ``token_ids`` and a ``loss_mask``. The mask is true
    only for the text tokens of ``loss_roles`` turns, plus their end markers if ``learn_to_end`` is set. A conversation
    is normally encoded in one pass into a single row with part 0 and ``whole`` true. One larger than ``part_bytes``
    has ``whole`` false and is split across tasks at turn boundaries; concatenating its rows in ``part`` order gives
    the same tokens. Create ``tokenizer`` with :func:`meterlake.llm.chat_tokenizers.chat_tokenizer`.

    Turns are ordered by ``turn`` (nulls last), then role, then text. Duplicate rows are kept as separate turns. Null
    roles and texts are treated as empty, rows with a null id form one conversation, and other columns are ignored.
    A single turn is never split, regardless of length. Empty input returns no rows.
    """
    tokenizer_bc = broadcast_by_value(turns.sparkSession, tokenizer)
    suffix_len = len(template.turn_end) if learn_to_end else 0

    def encode_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (conv_id, section), rows in groupby(iter_rows(batches), itemgetter(0, 1)):
            for chunk_index, chunk in enumerate(
                _chunk_turns((row[2:] for row in rows), part_bytes)
            ):
                formatted, spans = template.render(chunk)
                ids, offsets = tokenizer_bc.value.encode(formatted)
                loss_spans = [
                    (start, end + suffix_len)
                    for (start, end), (role, _) in zip(spans, chunk)
                    if role in loss_roles
                ]
                mask = mask_spans(
                    offsets, np.array(loss_spans, np.int64).reshape(-1, 2)
                )
                yield conv_id, (section << 32) + chunk_index, formatted, ids, mask

    def encode_sections(df: DataFrame, whole: bool) -> DataFrame:
        keys = ("conv_id", "section")
        sort_cols = (F.asc_nulls_last("turn"), "role", "text")
        sorted_df = (
            df.repartition(*keys)
            .sortWithinPartitions(*keys, *sort_cols)
            .select(*keys, "role", "text")
        )
        schema = f"conv_id {dict(sorted_df.dtypes)['conv_id']}, {_ENCODED_SCHEMA}"
        return map_to_rows(sorted_df, encode_conversations, schema, 64).withColumn(
            "whole", F.lit(whole)
        )

    # ``whole`` is a literal in each branch of the union, so filtering on it lets Spark prune the other branch.
    regular, oversized = _split_by_size(turns, part_bytes)
    return encode_sections(regular, whole=True).union(
        encode_sections(oversized, whole=False)
    )


def conversation_digests(
    df: DataFrame, tokenizer: ChatTokenizer, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode and checksum the output of :func:`format_conversations` for validation against the source turns.

    Returns one row per ``conv_id`` with ``n_turns``, ``turns_sha256`` (over each role and text, newline-terminated),
    ``loss_chars`` and ``loss_sha256`` (over the unescaped text selected by the loss mask), ``formatted_chars`` and
    ``n_tokens``. Unsplit conversations need no shuffle. Hashing is order-dependent, so the parts of an oversized
    conversation are shuffled to a single task and streamed in order.
    """
    tokenizer_bc = broadcast_by_value(df.sparkSession, tokenizer)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for conv_ids, _, ids, masks in (batch.columns for batch in batches)
            for row in zip(
                conv_ids.to_pylist(), lists_to_numpy(ids), lists_to_numpy(masks)
            )
        )
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = n_tokens = 0
            for _, ids, mask in parts:
                text = tokenizer_bc.value.decode(ids.tolist())
                loss_text = template.unescape(
                    tokenizer_bc.value.decode(ids[mask].tolist())
                )
                turns = template.parse(text)
                turns_hash.update(
                    "".join(f"{role}\n{content}\n" for role, content in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns = n_turns + len(turns)
                loss_chars = loss_chars + len(loss_text)
                formatted_chars = formatted_chars + len(text)
                n_tokens = n_tokens + len(ids)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, n_tokens

    input_cols = ("conv_id", "part", "token_ids", "loss_mask")
    whole_df = df.filter("whole").select(*input_cols)
    parts_df = df.filter(~F.col("whole")).select(*input_cols)
    schema = (
        f"conv_id {dict(whole_df.dtypes)['conv_id']}, n_turns long, turns_sha256 string, "
        "loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long"
    )
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return map_to_rows(whole_df, compute_digests, schema).union(
        map_to_rows(sorted_df, compute_digests, schema)
    )
