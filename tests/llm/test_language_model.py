"""Test the hidden Markov language model against brute-force path enumeration, reference counts and held-out text."""

import math
from collections import Counter
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pytest

from meterlake.llm.language_model import score_documents, train_language_model
from meterlake.llm.markov import HiddenMarkovModel
from meterlake.llm.runs import language_model_scores
from tests.llm.corpus import documents, lower, edge_case_rows, words
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_sample_rows,
    collect_tuples,
)

SEQUENCES = [[0, 2], [1], [3, 3, 0, 1, 2], [2, 0]]


def small_model():
    rng = np.random.default_rng(5)
    return HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3)
    )


def path_probabilities(model, sequence):
    return {
        path: model.starts[path[0]]
        * math.prod(model.moves[transition] for transition in pairwise(path))
        * math.prod(model.emissions[emission] for emission in zip(path, sequence))
        for path in product(range(3), repeat=len(sequence))
    }


def tokens(text):
    return [*words(lower(text)), None]


def unigram_scores(train_rows, rows):
    counts = Counter(token for row in train_rows for token in tokens(row[1]))
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text, *_ in rows:
        token_counts = [counts[token] for token in tokens(text)]
        yield doc_id, len(token_counts), sum(count > 0 for count in token_counts), sum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )


def test_forward_backward_matches_sum_over_all_paths():
    model = small_model()
    batch = (
        np.concatenate(SEQUENCES),
        np.array([len(sequence) for sequence in SEQUENCES]),
    )
    counts, likelihoods = np.zeros((3, 1 + 3 + 4)), []
    for sequence in SEQUENCES:
        path_probs = path_probabilities(model, sequence)
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            transitions = [
                (from_state, 1 + to_state) for from_state, to_state in pairwise(path)
            ]
            for cell in [
                (path[0], 0),
                *transitions,
                *((state, 4 + symbol) for symbol, state in zip(sequence, path)),
            ]:
                counts[cell] += prob / likelihoods[-1]
    assert model.log10_likelihoods(*batch) == pytest.approx(np.log10(likelihoods))
    assert model.expected_counts(*batch) == pytest.approx(counts, rel=1e-5)


def reference_forward_backward(model, sequence):
    emission_probs = model.emissions[:, sequence].T
    num_states = len(model.starts)
    forward = [model.starts * emission_probs[0]]
    backward = [np.ones(num_states)]
    for probs in emission_probs[1:]:
        forward.append(forward[-1] / forward[-1].sum() @ model.moves * probs)
    for probs in emission_probs[:0:-1]:
        backward.insert(0, model.moves @ (probs * backward[0] / backward[0].sum()))
    counts = np.zeros((num_states, 1 + num_states + model.emissions.shape[1]))
    for t, symbol in enumerate(sequence):
        counts[:, 1 + num_states + symbol] += (
            forward[t] * backward[t] / (forward[t] @ backward[t])
        )
        if t:
            transition_weights = (
                np.outer(forward[t - 1], emission_probs[t] * backward[t]) * model.moves
            )
            counts[:, 1 : 1 + num_states] += (
                transition_weights / transition_weights.sum()
            )
    counts[:, 0] = forward[0] * backward[0] / (forward[0] @ backward[0])
    return counts


@pytest.mark.parametrize("table", [1, 700, 1_000_000])
def test_long_sequence_counts_match_reference_for_any_table_size(table):
    sequences = [
        np.random.default_rng(size).integers(0, 4, size) for size in (300, 2000, 1, 301)
    ]
    counts = small_model().expected_counts(
        np.concatenate(sequences), np.array(list(map(len, sequences))), table
    )
    assert counts == pytest.approx(
        sum(
            reference_forward_backward(small_model(), sequence)
            for sequence in sequences
        ),
        rel=1e-4,
    )


def test_training_treats_long_text_as_single_sequence(spark):
    docs = documents(spark, [(1, "a " * 2000)])
    initial, trained = (
        train_language_model(docs, states=3, passes=passes).markov for passes in (0, 1)
    )
    counts = reference_forward_backward(initial, [1] * 2000 + [0])
    for actual, expected in zip(
        trained, HiddenMarkovModel.from_counts(counts, np.array([3, 2001]) / 2004)
    ):
        assert actual == pytest.approx(expected, rel=1e-3)


def test_large_vocabulary_gets_unique_symbol_per_token(spark):
    docs = documents(
        spark,
        [
            (n, " ".join(f"w{n // 2}-{position}" for position in range(100)))
            for n in range(1400)
        ],
    )
    model = train_language_model(docs, states=2, passes=1, symbols=1 << 17)
    assert len(set(model.head.symbols)) == 70_001 and model.shared_symbol_share == 0


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(sample, "documents")
    ]
    train_rows = [row for row in rows if crc32(str(row[0]).encode()) % 7 != 2]
    scored = language_model_scores(spark, sample).toArrow()
    assert_same_rows(
        collect_tuples(scored, "doc_id", "n_tokens", "n_known", "base_score"),
        unigram_scores(train_rows, rows),
    )
    assert set(collect_tuples(scored, "train_tokens")) == {
        (sum(len(tokens(text)) for _, text in train_rows),)
    }

    held_out = [row for row in collect_dicts(scored) if row["held_out"]]
    gains = [row["score"] - row["base_score"] for row in held_out]
    assert len(held_out) == len(rows) - len(train_rows)
    assert sum(gains) > 0.2 * sum(row["n_tokens"] for row in held_out)
    assert sum(gain > 0 for gain in gains) > 0.9 * len(gains)


def test_edge_case_scores_match_for_broadcast_and_joined_counts(spark, crowded):
    train_rows = [
        (n, " ".join(f"W{position % (n + 1)}" for position in range(40)))
        for n in range(30)
    ] + edge_case_rows()
    rows = [*train_rows, (100, "w3 unseen w29")]
    results = [
        collect_tuples(
            score_documents(
                documents(spark, rows),
                train_language_model(
                    documents(spark, train_rows),
                    passes=1,
                    symbols=4,
                    head_tokens=head_tokens,
                ),
            ).drop("source")
        )
        for head_tokens in (6, 100_000)
    ]
    assert_same_rows(*results)
    assert_same_rows([row[:4] for row in results[0]], unigram_scores(train_rows, rows))
    assert all(math.isfinite(row[4]) and row[4] < 0 for row in results[0])


def test_token_probabilities_sum_to_one(spark):
    model = train_language_model(
        documents(spark, [(1, "a a a b b c"), (2, "a b d")]), states=1, passes=1
    )
    texts = ["", "a", "b", "c", "d", "unseen"]
    scores = dict(
        collect_tuples(
            score_documents(documents(spark, enumerate(texts)), model),
            "doc_id",
            "score",
        )
    )
    eos_score = scores.pop(0)
    assert 10**eos_score + sum(
        10 ** (score - eos_score) for score in scores.values()
    ) == pytest.approx(1)


def test_model_trained_on_empty_input_has_no_known_tokens(spark):
    model = train_language_model(documents(spark, []), passes=1)
    (row,) = collect_tuples(score_documents(documents(spark, [(1, "a b")]), model))
    assert row == (1, "web", 3, 0, 0.0, pytest.approx(0.0))
