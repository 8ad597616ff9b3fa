"""Small test corpora and pure-Python reference implementations of the shared text logic. All text is synthetic."""

import random
import re
import string
from collections import Counter
from itertools import combinations

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    return create_df(
        spark, DOCUMENTS_SCHEMA, [(*row, "web")[:3] for row in rows]
    ).coalesce(3)


def generate_text(seed, num_words):
    """Generate ``num_words`` random words, giving a distinct text for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuéñ", k=rng.randint(4, 8)))
        for _ in range(num_words)
    )


def replace_words(text, positions, seed):
    tokens = text.split(" ")
    for position in positions:
        tokens[position] = generate_text(f"{seed}-{position}", 1)
    return " ".join(tokens)


def edge_case_rows(first_id=9000):
    """Return rows covering nulls, blank text, very long text, an exact duplicate, and duplicate or null IDs."""
    duplicate_row = (first_id + 4, generate_text("repeated", 70), "odd")
    return [
        (first_id, None, "odd"),
        (first_id + 1, "", None),
        (first_id + 2, " \t\n\r\n", "odd"),
        (first_id + 3, generate_text("long", 30_000), None),
        duplicate_row,
        duplicate_row,
        (first_id + 5, generate_text("one of two", 60), "odd"),
        (first_id + 5, generate_text("two of two", 60) + "\n", "odd"),
        (None, generate_text("no id", 55) + " 😀 İß x y", None),
        (None, None, None),
    ]


def lower(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text, shingle_size):
    tokens = words(lower(text))
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, min(len(tokens), 1)))
    }


def similar_pairs(sets, threshold_percent):
    return [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if left
        and 100 * len(left & right)
        >= threshold_percent * (len(left) + len(right) - len(left & right))
    ]


def component_labels(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        if labels[src] != labels[dst]:
            low, high = sorted((labels[src], labels[dst]))
            labels = [low if label == high else label for label in labels]
    return labels


def assert_same_multiset(actual, expected):
    actual_counts = Counter(map(repr, actual))
    expected_counts = Counter(map(repr, expected))
    assert (
        [row[:300] for row in actual_counts - expected_counts]
        == [row[:300] for row in expected_counts - actual_counts]
        == []
    )
