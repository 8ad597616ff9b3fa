"""Score texts with a hidden Markov language model trained on the corpus.

A text is tokenized into ASCII-lowercased words plus an end-of-text token. Each frequent token has its own HMM
symbol. All other tokens share one rare symbol and split its probability by their exact counts with add-one
smoothing, with one extra pseudocount for unseen words. The full token count table grows with the corpus, so only
a bounded head vocabulary is broadcast, and the counts of tail tokens are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.batches import (
    binary_array,
    unpack_binary_array,
    counts_to_offsets,
    list_array,
    apply_text_udf,
    broadcast_by_value,
    struct_array,
    iter_text_slices,
)
from meterlake.llm.columns import AliasedFrame
from meterlake.llm.markov import HiddenMarkovModel
from meterlake.llm.scratch import ScratchSpace, materialize_for_application
from meterlake.llm.words import hash_words
from meterlake.operators.skew import join_dimension

# Hash value of the end-of-text token.
_END_TOKEN = 0
_RARE_SYMBOL = 0
_COUNTING_BYTES = 4 << 20
# Scoring is vectorized across texts, so large batches are needed to amortize the cost of a long text.
_SCORING_BYTES = 32 << 20


class _TokenBatch(NamedTuple):
    """Dictionary-encoded tokens: ``distinct[places[bounds[i]:bounds[i + 1]]]`` are the hashes of text ``i``."""

    distinct: np.ndarray
    places: np.ndarray
    bounds: np.ndarray


def _tokenize(texts: pa.Array) -> _TokenBatch:
    hashes, offsets = hash_words(texts)
    encoded = pa.array(
        np.insert(hashes.view(np.int64), offsets[1:], _END_TOKEN)
    ).dictionary_encode()
    return _TokenBatch(
        encoded.dictionary.to_numpy(),
        encoded.indices.to_numpy(),
        offsets + np.arange(len(offsets)),
    )


class _HeadVocabulary(NamedTuple):
    """The most frequent ``tokens``, sorted by ascending hash, with their ``counts`` and ``symbols``."""

    tokens: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's count and symbol, or 0 and the rare symbol if it is not in the head vocabulary."""
        indices = np.searchsorted(self.tokens, tokens)
        found = indices < len(self.tokens)
        found[found] = self.tokens[indices[found]] == tokens[found]
        counts = np.zeros(len(tokens), np.int64)
        symbols = np.full(len(tokens), _RARE_SYMBOL, self.symbols.dtype)
        counts[found], symbols[found] = (
            self.counts[indices[found]],
            self.symbols[indices[found]],
        )
        return counts, symbols


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` holds the ``count`` of every training ``token``, keyed by its 64-bit hash."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    rare_shares: int
    head: _HeadVocabulary
    markov: HiddenMarkovModel

    @property
    def shared_symbol_share(self) -> float:
        """The fraction of training tokens mapped to the rare symbol. Increase ``symbols`` to reduce it."""
        return 1 - int(self.head.counts[self.head.symbols != _RARE_SYMBOL].sum()) / (
            self.train_tokens or 1
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"], _COUNTING_BYTES):
            tokens = _tokenize(batch["text"][text_slice])
            yield pa.record_batch(
                {"token": tokens.distinct, "count": np.bincount(tokens.places)}
            )


def _build_head_vocabulary(
    counts: DataFrame, head_tokens: int, symbols: int
) -> _HeadVocabulary:
    """Collect up to ``head_tokens`` top tokens, taking the cutoff from a count histogram to avoid a global sort."""
    cumulative_window = Window.partitionBy(F.lit(0)).orderBy(F.desc("count"))
    histogram = counts.groupBy("count").agg(F.count("*").alias("tokens"))
    head_bins = histogram.withColumn(
        "so_far", F.sum("tokens").over(cumulative_window)
    ).filter(F.col("so_far") <= head_tokens)
    min_count = head_bins.agg(F.min("count")).first()[0]
    table = (
        counts.filter(F.col("count") >= F.lit(min_count).cast("long"))
        .toArrow()
        .sort_by("token")
    )
    tokens = table["token"].to_numpy()
    frequencies = table["count"].to_numpy()
    # Words seen once always map to the rare symbol, so each state learns how often to expect an unseen word.
    rare_threshold = np.sort(frequencies)[-symbols] if len(tokens) >= symbols else 1
    has_symbol = frequencies > rare_threshold
    return _HeadVocabulary(
        tokens,
        frequencies,
        (np.cumsum(has_symbol) * has_symbol).astype(np.min_scalar_type(symbols)),
    )


def _training_sequences(texts: DataFrame, head: _HeadVocabulary) -> DataFrame:
    """Encode each text as a ``sequence`` of packed symbols to avoid tokenizing it again on every pass."""
    broadcast_head = broadcast_by_value(texts.sparkSession, head)

    def encode_texts(text_batch: pa.Array) -> pa.Array:
        distinct, indices, offsets = _tokenize(text_batch)
        return binary_array(
            broadcast_head.value.look_up(distinct)[1][indices], offsets
        ).cast(pa.binary())

    return texts.select(
        apply_text_udf(encode_texts, "binary", F.col("text")).alias("sequence")
    )


def _expected_counts(
    sequences: DataFrame, symbol_type: np.dtype, model: HiddenMarkovModel
) -> np.ndarray:
    """Run one Baum-Welch E-step, summing expected counts within each partition and then aggregating by event."""
    states = [f"state_{state}" for state in range(len(model.starts))]
    shape = (len(states), 1 + len(states) + model.emissions.shape[1])
    broadcast_model = broadcast_by_value(sequences.sparkSession, model)

    def count_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            symbols, offsets = unpack_binary_array(batch["sequence"], symbol_type)
            counts += broadcast_model.value.expected_counts(symbols, np.diff(offsets))
        events = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch({"event": events, **dict(zip(states, counts[:, events]))})

    partial_counts = sequences.mapInArrow(
        count_states,
        ", ".join(["event long", *(f"{state} double" for state in states)]),
    )
    totals = (
        partial_counts.groupBy("event")
        .agg(*(F.sum(state).alias(state) for state in states))
        .toArrow()
    )
    broadcast_model.unpersist()
    counts = np.zeros(shape)
    counts[:, totals["event"].to_numpy()] = [
        totals[state].to_numpy() for state in states
    ]
    return counts


def train_language_model(
    docs: DataFrame,
    states: int = 8,
    passes: int = 6,
    symbols: int = 1 << 15,
    head_tokens: int = 1 << 19,
    seed: int = 0,
) -> LanguageModel:
    """Train a model with ``passes`` Baum-Welch iterations, treating each ``text`` as one sequence of any length.

    ``states`` times ``symbols`` bounds the size of the HMM. ``head_tokens`` limits how many token counts are
    broadcast and does not affect scores. A null text contributes only the end-of-text token, and duplicate rows
    are each counted. A model trained on empty input has an empty vocabulary and gives every text probability 1.
    """
    if not 1 <= symbols <= head_tokens:
        raise ValueError("symbols must be positive, and at most head_tokens")
    texts = docs.select("text")
    counts = texts.mapInArrow(_count_tokens, "token long, count long")
    counts = materialize_for_application(
        counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    total_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    head = _build_head_vocabulary(counts, head_tokens, symbols)
    smoothed_counts = head.counts[head.symbols != _RARE_SYMBOL] + 1
    smoothed_rare_count = total_tokens + vocab_size + 1 - int(smoothed_counts.sum())
    frequencies = np.append(smoothed_rare_count, smoothed_counts) / (
        total_tokens + vocab_size + 1
    )

    hmm = HiddenMarkovModel.initial(frequencies, states, seed)
    with ScratchSpace() as scratch:
        sequences = scratch.table(_training_sequences(texts, head))
        for _ in range(passes):
            hmm = HiddenMarkovModel.from_counts(
                _expected_counts(sequences, head.symbols.dtype, hmm), frequencies
            )
    return LanguageModel(
        counts, total_tokens, vocab_size, smoothed_rare_count, head, hmm
    )


def _partial_scores(text: Column, model: LanguageModel) -> Column:
    """Compute each text's map-side partial scores and list the ``tail`` tokens whose counts require a join."""
    broadcast_model = broadcast_by_value(
        model.counts.sparkSession, (model.head, model.markov)
    )
    log_rare_count = math.log10(model.rare_shares)

    def look_up_tokens(
        texts: pa.Array, head: _HeadVocabulary
    ) -> tuple[np.ndarray, ...]:
        distinct, indices, offsets = _tokenize(texts)
        counts, symbols = head.look_up(distinct)
        log_counts = np.log10(counts + 1)
        rare_log_probs = (symbols == _RARE_SYMBOL) * (log_counts - log_rare_count)
        sums = [
            np.add.reduceat(values[indices], offsets[:-1])
            for values in (log_counts, rare_log_probs)
        ]
        tail = np.flatnonzero((counts == 0)[indices])
        return (
            symbols[indices],
            np.diff(offsets),
            *sums,
            distinct[indices[tail]],
            np.diff(np.searchsorted(tail, offsets)),
        )

    def score_texts(texts: pa.Array) -> pa.StructArray:
        head, hmm = broadcast_model.value
        lookups = [
            look_up_tokens(texts[text_slice], head)
            for text_slice in iter_text_slices(texts)
        ]
        symbols, lengths, log_counts, rare_log_probs, tail_tokens, tail_sizes = map(
            np.concatenate, zip(*lookups)
        )
        score = hmm.log10_likelihoods(symbols, lengths) + rare_log_probs
        tails = list_array(tail_tokens, counts_to_offsets(tail_sizes))
        return struct_array(
            tokens=lengths, log_shares=log_counts, score=score, tail=tails
        )

    schema = "tokens long, log_shares double, score double, tail array<long>"
    return apply_text_udf(score_texts, schema, text, slice_bytes=_SCORING_BYTES)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row, dropping ``text`` and adding ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's exact log10 probability of the whole text, computed with the scaled forward algorithm.
    ``base_score`` is the log10 probability under an add-one unigram baseline, and ``n_known`` counts the tokens seen
    in training. A null or empty text has only the end-of-text token. Duplicate rows are each scored. Empty input
    gives empty output, and result columns overwrite input columns of the same name.
    """
    aliased = AliasedFrame(docs)
    with ScratchSpace() as scratch:
        sums = aliased.rows.withColumn(
            "sums", _partial_scores(aliased.text, model)
        ).drop(aliased.alias("text"))
        sums = scratch.table(sums.withColumn("row_id", F.monotonically_increasing_id()))
        tail_stats = join_dimension(
            sums.select("row_id", F.explode("sums.tail").alias("token")),
            model.counts,
            ["token"],
        )
        tail_stats = tail_stats.groupBy("row_id").agg(
            F.count("*").alias("tail_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("tail_log_shares"),
        )
        n_tokens = F.col("sums.tokens")
        tail_log_counts = F.coalesce("tail_log_shares", F.lit(0.0))
        log_normalizer = math.log10(model.train_tokens + model.distinct_tokens + 1)
        result_cols = {
            "n_tokens": n_tokens,
            "n_known": n_tokens
            - F.col("tail_size")
            + F.coalesce("tail_known", F.lit(0)),
            "base_score": F.col("sums.log_shares")
            + tail_log_counts
            - n_tokens * log_normalizer,
            "score": F.col("sums.score") + tail_log_counts,
        }
        joined = sums.withColumn("tail_size", F.size("sums.tail")).join(
            tail_stats, "row_id", "left"
        )
        scored = materialize_for_application(
            joined.withColumns(result_cols).drop("sums")
        )
    return aliased.restore(scored, **{name: F.col(name) for name in result_cols})
