"""Mix sources according to target weights, producing shards of fixed-length word blocks.

1. Each source's documents are concatenated in pseudorandom order and split into blocks.
2. For each output shard, the number of slots per source is drawn from a multinomial distribution.
3. A source's n-th slot is assigned the n-th block of its permutation. Once all its blocks are used, the next epoch
   starts with a new permutation, so no word is sampled twice before every word has been sampled once.
4. Slots are joined to blocks on source and block index.

Planning uses only word counts. Text is shuffled only by :meth:`Mixture.blocks` and :meth:`Mixture.documents`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.batches import apply_text_udf
from meterlake.llm.columns import (
    SPACE_PATTERN,
    WORD_PATTERN,
    AliasedFrame,
    let,
    split_words,
)
from meterlake.llm.hashing import permute
from meterlake.llm.scratch import ScratchSpace, materialize_for_application
from meterlake.llm.words import find_word_spans
from meterlake.operators.skew import detect_heavy_keys, join_dimension

# Weights are configured per source, so the source count must be small. Exceeding it raises; sources are never dropped.
MAX_SOURCES = 10_000
# Maximum number of shard groups. Each group is sampled by a single task.
_SHARD_GROUPS = 256
_BUCKET_ROWS = 256
_MAX_BUCKET_BITS = 20
_COPIES_AT_ONCE = 4096

type Source = str | None
type Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]


def allocate_budget(
    sizes: Sequence[int],
    weights: Sequence[float],
    budget: Fraction,
    max_epochs: Fraction,
) -> list[Fraction]:
    """Allocate ``budget`` by weight, capping each source at ``max_epochs`` times its size and redistributing excess."""
    targets = [Fraction(0)] * len(sizes)
    positive_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight > 0
    }
    remaining_weight = sum(positive_weights.values())
    for index in sorted(
        positive_weights, key=lambda index: sizes[index] / positive_weights[index]
    ):
        targets[index] = min(
            budget * positive_weights[index] / remaining_weight,
            max_epochs * sizes[index],
        )
        budget = budget - targets[index]
        remaining_weight = remaining_weight - positive_weights[index]
    return targets


def draw_source_counts(
    n_slots: int, remaining: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Draw multinomial slot counts proportional to, and capped at, each source's ``remaining`` blocks."""
    counts = np.zeros_like(remaining)
    while (unfilled := n_slots - counts.sum()) > 0:
        available = remaining - counts
        counts += np.minimum(
            rng.multinomial(unfilled, available / available.sum()), available
        )
    return counts


class _Schedule(NamedTuple):
    """Assigns blocks to slots from each source's available (``sizes``) and target (``quotas``) word counts."""

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    def draws(self) -> np.ndarray:
        """Return the number of slots each source fills."""
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * -(-self.sizes // self.block_words) - (
            -remainder // self.block_words
        )

    def blocks(self, source_no: int, draw_indices: np.ndarray) -> dict[str, np.ndarray]:
        """Map a source's draws to blocks. Any partial block ends each epoch, and the quota truncates the last draw."""
        size = self.sizes[source_no]
        n_full_blocks = self.sizes[source_no] // self.block_words
        epochs, positions = np.divmod(draw_indices, -(-size // self.block_words))
        blocks = positions.copy()
        for epoch in np.unique(epochs).tolist():
            mask = (epochs == epoch) & (positions < n_full_blocks)
            blocks[mask] = permute(
                positions[mask], n_full_blocks, self.seed, source_no, epoch
            )
        capacity = np.minimum(
            self.quotas[source_no] - epochs * size - positions * self.block_words,
            self.block_words,
        )
        return {
            "source_no": np.full(len(draw_indices), source_no),
            "block": blocks,
            "epoch": epochs,
            "room": capacity,
        }

    def shard(
        self, shard: int, draw_offsets: np.ndarray, remaining: np.ndarray
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return a shard's slots and per-source counts, given each source's draw offset and ``remaining`` draws."""
        rng = np.random.default_rng([self.seed, 1, shard])
        counts = draw_source_counts(
            min(self.shard_blocks, remaining.sum()), remaining, rng
        )
        source_blocks = [
            self.blocks(i, draw_offsets[i] + np.arange(counts[i]))
            for i in np.flatnonzero(counts)
        ]
        columns = {
            name: np.concatenate([blocks[name] for blocks in source_blocks])
            for name in source_blocks[0]
        }
        slots = rng.permutation(counts.sum())
        return (
            pa.record_batch(
                {"shard": np.full(len(slots), shard), "slot": slots, **columns}
            ),
            counts,
        )


def _build_slots(rows: DataFrame, schedule: _Schedule) -> DataFrame:
    """Generate all shards' slots. Source counts are drawn per shard group on the driver, then per shard in tasks."""
    spark = rows.sparkSession
    remaining = schedule.draws()
    shards_per_group = max(
        1, math.ceil(remaining.sum() / (schedule.shard_blocks * _SHARD_GROUPS))
    )
    rng = np.random.default_rng([schedule.seed, 2])
    group_offsets = [np.zeros_like(remaining)]
    while remaining.any():
        counts = draw_source_counts(
            min(shards_per_group * schedule.shard_blocks, remaining.sum()),
            remaining,
            rng,
        )
        remaining = remaining - counts
        group_offsets.append(group_offsets[-1] + counts)
    broadcast_offsets = spark.sparkContext.broadcast(group_offsets)

    def fill_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in (group for batch in batches for group in batch["id"].to_pylist()):
            shard, (draw_offsets, end_offsets) = (
                group * shards_per_group,
                broadcast_offsets.value[group : group + 2],
            )
            while (draw_offsets < end_offsets).any():
                slots, counts = schedule.shard(
                    shard, draw_offsets, end_offsets - draw_offsets
                )
                shard = shard + 1
                draw_offsets = draw_offsets + counts
                yield slots

    schema = "shard long, slot long, source_no long, block long, epoch long, room long"
    return spark.range(len(group_offsets) - 1).mapInArrow(fill_shards, schema)


def _count_words(texts: pa.Array) -> np.ndarray:
    return np.diff(find_word_spans(texts).bounds)


def _assign_word_offsets(doc_sizes: DataFrame, row_count: int, seed: int) -> DataFrame:
    """Return one row per document with the ``offset`` of its first word within its source.

    The running total is computed within hash buckets and then across buckets, so a large source is never processed
    by a single task. Duplicate rows stay collapsed until their offsets are known.
    """
    bucket_bits = min(
        _MAX_BUCKET_BITS, max(1, (row_count // _BUCKET_ROWS).bit_length())
    )
    sort_key = F.xxhash64(F.lit(seed), "doc_key")
    words = F.col("size") * F.col("copies")
    bucketed = doc_sizes.withColumn("bucket", F.shiftright(sort_key, 64 - bucket_bits))
    totals = bucketed.groupBy("source_no", "bucket").agg(F.sum(words).alias("words"))
    base_offset = F.sum("words").over(
        Window.partitionBy("source_no").orderBy("bucket")
    ) - F.col("words")
    layout = bucketed.join(
        totals.select("source_no", "bucket", base_offset.alias("before")),
        ["source_no", "bucket"],
    )
    local_offset = (
        F.sum(words).over(
            Window.partitionBy("source_no", "bucket").orderBy(sort_key, "doc_key")
        )
        - words
    )
    layout = layout.withColumn("offset", F.col("before") + local_offset)

    chunk_starts = F.sequence(F.lit(0), F.col("copies") - 1, F.lit(_COPIES_AT_ONCE))
    layout = layout.withColumn("first_copy", F.explode(chunk_starts)).repartition(
        "doc_key", "first_copy"
    )
    copies = F.sequence(
        "first_copy",
        F.least(F.col("first_copy") + _COPIES_AT_ONCE, F.col("copies")) - 1,
    )
    offset = F.col("offset") + F.col("copy") * F.col("size")
    return layout.withColumn("copy", F.explode(copies)).select(
        *doc_sizes.drop("copies").columns, offset.alias("offset")
    )


def _excerpt(text: Column, spans: Column) -> Column:
    """Extract the words in the ascending ``spans``, preserving their spacing and inserting a newline at each gap."""

    def join_spans(spaced_words: Column) -> Column:
        def extract_span(span: Column, index: Column) -> Column:
            span_text = F.array_join(
                F.slice(spaced_words, span["first_word"] + 1, span["words"]), ""
            )
            gap_follows = (
                F.get(spans, index + 1)["first_word"]
                > span["first_word"] + span["words"]
            )
            return F.when(
                gap_follows, F.concat(F.rtrim(span_text), F.lit("\n"))
            ).otherwise(span_text)

        return F.rtrim(F.array_join(F.transform(spans, extract_span), ""))

    return let(
        F.regexp_extract_all(text, F.lit(f"{WORD_PATTERN}{SPACE_PATTERN}*"), 0),
        join_spans,
    )


@dataclass(frozen=True)
class Mixture:
    """A mixing plan. Each ``placements`` row assigns a document span (``first_word``, ``words``) to a slot."""

    placements: DataFrame
    _layout: DataFrame
    _docs: AliasedFrame

    def taken(self) -> DataFrame:
        """Report the number of words sampled from each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled) and ``source``.
        """
        join_keys = ["source_no", "offset", "size"]
        totals = self.placements.groupBy(*join_keys).agg(F.sum("words").alias("taken"))
        report = self._layout.join(totals, join_keys, "left").fillna(0, "taken")
        return report.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def _with_originals(self, samples: DataFrame) -> DataFrame:
        originals = self._docs.keyed("source").dropDuplicates(["doc_key"])
        is_heavy_key = detect_heavy_keys(self._layout, ["doc_key"])
        if is_heavy_key is None:
            return samples.join(originals, "doc_key")
        heavy_key_rows = join_dimension(
            samples.filter(is_heavy_key), originals.filter(is_heavy_key), ["doc_key"]
        )
        return (
            samples.filter(~is_heavy_key)
            .join(originals, "doc_key")
            .unionByName(heavy_key_rows)
        )

    def documents(self) -> DataFrame:
        """Return the mixture with the input columns, one row per document and ``epoch`` in which it is sampled.

        A fully sampled document is unchanged. Otherwise its text is reduced to the sampled words and the row is flagged
        ``is_cut``: it may be short or spliced, and annotations computed on the full document may no longer apply.
        """
        spans = F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias(
            "spans"
        )
        samples = self.placements.groupBy("doc_key", "offset", "size", "epoch").agg(
            spans, F.sum("words").alias("words")
        )
        text = self._docs["text"]
        is_cut = F.col("words") < F.col("size")
        sampled_text = F.when(is_cut, _excerpt(text, F.col("spans"))).otherwise(text)
        return self._docs.restore(
            self._with_originals(samples),
            text=sampled_text,
            epoch=F.col("epoch"),
            is_cut=is_cut,
        )

    def blocks(self) -> DataFrame:
        """Return training blocks: ``shard``, ``slot``, ``source``, ``tokens`` and the contributing ``doc_ids``."""
        spans = F.collect_list(F.struct("shard", "slot", "first_word", "words")).alias(
            "uses"
        )
        samples = self._with_originals(
            self.placements.groupBy("doc_key", "offset").agg(spans)
        )

        def slice_tokens(words: Column) -> Column:
            return F.transform(
                "uses",
                lambda span: span.withField(
                    "tokens", F.slice(words, span["first_word"] + 1, span["words"])
                ),
            )

        id_columns = [self._docs[name].alias(name) for name in ("doc_id", "source")]
        segments = samples.select(
            *id_columns,
            "offset",
            F.inline(let(split_words(self._docs.text), slice_tokens)),
        )
        sorted_segments = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "tokens"))
        ).alias("parts")
        packed = segments.groupBy("shard", "slot", "source").agg(sorted_segments)
        return packed.withColumns(
            {"tokens": F.flatten("parts.tokens"), "doc_ids": F.col("parts.doc_id")}
        ).drop("parts")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``total_share`` times the word count of ``docs``, allocated per ``source`` by ``weights``.

    ``weights`` maps sources to weights, or is a function that builds the mapping from the sources sorted by code
    point, nulls last. Sources without a weight are excluded, and no source contributes more than ``max_epochs`` times
    its size. Each contributes exactly its target, rounded down. Blocks have ``block_words`` words, except a source's
    last block in each epoch, and shards have ``shard_blocks`` slots, except the last. The plan is deterministic for
    the same rows and seed, regardless of row order or partitioning.

    Null is treated as a regular source. Null or empty text has size 0 and is never sampled. Rows with the same id,
    source and text count as separate documents, and their other columns come from an arbitrary one of the duplicates.
    Empty input produces an empty mixture. ``epoch`` and ``is_cut`` overwrite input columns of the same name.
    """
    aliased_docs = AliasedFrame(docs)
    spark = docs.sparkSession
    id_columns = [aliased_docs[name].alias(name) for name in ("doc_id", "source")]
    size = apply_text_udf(_count_words, "long", aliased_docs.text).alias("size")
    doc_sizes = aliased_docs.keyed("source").select(*id_columns, "doc_key", size)
    with ScratchSpace() as scratch:
        doc_sizes = scratch.table(
            doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("copies"))
        )
        totals = doc_sizes.groupBy("source").agg(
            F.sum(F.col("size") * F.col("copies")).alias("words"), F.count("*")
        )
        totals = totals.orderBy(F.asc_nulls_last("source")).take(MAX_SOURCES + 1)
        if len(totals) > MAX_SOURCES:
            raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")
        names, sizes, row_counts = (
            [row[index] for row in totals] for index in range(3)
        )
        source_weights = weights(names) if callable(weights) else weights
        budget = Fraction(str(total_share)) * sum(sizes)
        epoch_limit = Fraction(str(max_epochs))
        targets = allocate_budget(
            sizes, [source_weights.get(name, 0) for name in names], budget, epoch_limit
        )

        source_rows = [
            (name, index, sizes[index], float(targets[index]))
            for index, name in enumerate(names)
        ]
        schema = f"name {dict(doc_sizes.dtypes)['source']}, source_no long, source_size long, target double"
        sources = F.broadcast(spark.createDataFrame(source_rows, schema))
        with_sources = doc_sizes.join(
            sources, F.col("source").eqNullSafe(F.col("name"))
        ).drop("name")
        layout = materialize_for_application(
            _assign_word_offsets(with_sources, sum(row_counts), seed)
        )

    quotas = np.array([math.floor(target) for target in targets], np.int64)
    slots = _build_slots(
        layout,
        _Schedule(np.array(sizes, np.int64), quotas, block_words, shard_blocks, seed),
    )
    doc_start = F.col("offset")
    doc_end = F.col("offset") + F.col("size")
    block_start = F.col("block") * block_words
    block_range = F.sequence(
        F.expr(f"offset div {block_words:d}"),
        F.expr(f"(offset + size - 1) div {block_words:d}"),
    )
    doc_blocks = layout.filter(F.col("size") > 0).withColumn(
        "block", F.explode(block_range)
    )
    span_start = F.greatest(doc_start, block_start)
    span_end = F.least(doc_end, block_start + F.col("room"))
    # Spark estimates the size of the slots from the few rows that generate them, and would otherwise broadcast them.
    placements = doc_blocks.join(slots.hint("merge"), ["source_no", "block"]).filter(
        span_start < span_end
    )
    placements = placements.select(
        *("shard", "slot", "epoch", "doc_id", "doc_key", "source_no", "offset", "size"),
        (span_start - doc_start).cast("int").alias("first_word"),
        (span_end - span_start).cast("int").alias("words"),
    )
    return Mixture(materialize_for_application(placements), layout, aliased_docs)
