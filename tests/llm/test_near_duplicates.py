"""Tests for the exact Jaccard similarity join against a brute-force all-pairs comparison."""

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from meterlake.llm import set_join
from meterlake.llm.families import group_into_families
from meterlake.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from meterlake.llm.scratch import materialize_for_application
from meterlake.llm.words import iter_shingle_sets
from tests.llm.corpus import (
    assert_same_multiset,
    component_labels,
    documents,
    edge_case_rows,
    generate_text,
    shingle_set,
    similar_pairs,
    replace_words,
)
from tests.support import collect_tuples


def near_duplicate_rows():
    """Return rows with a large near-duplicate cluster, a similarity chain, nested texts, a shared passage, exact duplicates and short texts."""
    rng = random.Random(3)
    base = generate_text("base", 120)
    chain = generate_text("chain", 400).split()
    texts = [
        replace_words(base, rng.sample(range(120), rng.randint(1, 4)), n)
        for n in range(330)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 6)]
    texts += [generate_text("nested", size) for size in range(18, 45)]
    texts += [
        f"{generate_text('passage', 80)} {generate_text(n, n)}" for n in range(1, 30)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(120)]
    texts += [
        base,
        base,
        base.upper(),
        base.replace(" ", "\n\t"),
        "É",
        "é",
        "x y",
        "X  y",
        "x y z",
    ]
    rng.shuffle(texts)
    return [
        *((doc_id, text, "web") for doc_id, text in enumerate(texts)),
        *edge_case_rows(),
        (None, base, None),
    ]


def build_families(sets):
    return list(
        group_into_families(
            (
                (set_id, 1, np.array(sorted(tokens)))
                for set_id, tokens in enumerate(sets)
            ),
            Fraction(4, 5),
        )
    )


def test_highly_similar_sets_form_one_clique_across_families():
    rng = random.Random(5)
    edit_counts = [rng.randint(0, 8) for _ in range(700)]
    sets = [
        set(range(100)) ^ {*rng.sample(range(100), n), *rng.sample(range(100, 999), n)}
        for n in edit_counts
    ]
    clique_families = [
        (clique, family) for clique, family in build_families(sets) if clique
    ]
    clique_sets = [
        sets[set_id] for _, family in clique_families for set_id in family.set_ids
    ]
    assert (
        len(clique_families) == 3
        and len({clique for clique, _ in clique_families}) == 1
    )
    assert len(clique_sets) == sum(n <= 5 for n in edit_counts) and len(
        similar_pairs(clique_sets, 80)
    ) == math.comb(len(clique_sets), 2)


def test_shingle_set_sizes_match_reference():
    texts = [row[1] for row in near_duplicate_rows()]
    assert [len(tokens) for tokens in iter_shingle_sets(pa.array(texts), 4)] == [
        len(shingle_set(text, 4)) for text in texts
    ]


def test_family_overlaps_match_intersection_sizes():
    rng = random.Random(4)
    sets = [
        set(rng.sample(range(start, start + 40), 32))
        for start in (0, 20, 25)
        for _ in range(8)
    ]
    families = [family for _, family in build_families(sets)]
    assert 1 < len(families) < 6
    for left in families:
        for right in families:
            expected = [
                [len(sets[i] & sets[j]) for j in right.set_ids] for i in left.set_ids
            ]
            assert left.overlaps(right).tolist() == expected


@pytest.mark.parametrize(
    ("width", "percent", "is_crowded"), [(4, 85, False), (5, 80, True), (2, 50, False)]
)
def test_components_and_degrees_match_brute_force(
    spark, request, monkeypatch, width, percent, is_crowded
):
    if is_crowded:
        request.getfixturevalue("crowded")
        monkeypatch.setattr(set_join, "LIST_ENTRIES", 3)
    rows = near_duplicate_rows()
    sets = [shingle_set(row[1], width) for row in rows]
    pairs = similar_pairs(sets, percent)
    labels = component_labels(len(rows), pairs)
    degrees = Counter(node for pair in pairs for node in pair)
    ids_by_label = {
        label: [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        for label in labels
    }
    assert_same_multiset(
        collect_tuples(
            near_duplicate_groups(documents(spark, rows), width, percent / 100)
        ),
        [
            (
                row[0],
                len(sets[n]),
                min(ids_by_label[labels[n]], default=None),
                degrees[n],
            )
            for n, row in enumerate(rows)
        ],
    )


def test_shared_boilerplate_does_not_inflate_candidate_pairs(spark, monkeypatch):
    def spy_on_candidates(*args):
        pairs_df = materialize_for_application(original_candidates(*args))
        candidate_counts.append(pairs_df.count())
        return pairs_df

    original_candidates = set_join._candidates
    candidate_counts = []
    rng = random.Random(0)
    monkeypatch.setattr(set_join, "_candidates", spy_on_candidates)
    passages = [generate_text(n, 40) for n in range(40)]
    texts = [" ".join(rng.sample(passages, 8)) for _ in range(1200)]
    texts += [replace_words(text, [100, 200], 0) for text in texts[:10]]
    groups_df = near_duplicate_groups(documents(spark, enumerate(texts)), 4, 0.85)
    assert sorted(
        collect_tuples(groups_df.filter("doc_id != component_id"), "component_id")
    ) == list(zip(range(10)))
    assert candidate_counts[0] < len(texts) / 10


def test_keeps_one_row_per_duplicate_group(spark):
    base = generate_text("base", 200)
    expected = [
        (1, replace_words(base, [50], 1), "web"),
        (4, generate_text("other", 200), "web"),
        *set(edge_case_rows()),
    ]
    duplicates = [
        (2, base, "web"),
        (3, base, "blog"),
        (None, base, "web"),
        edge_case_rows()[4],
    ]
    assert_same_multiset(
        collect_tuples(drop_near_duplicates(documents(spark, duplicates + expected))),
        expected,
    )
