"""Tests for line deduplication and banded edit distance against a reference Levenshtein implementation."""

import random

import pytest
from pyspark.sql import functions as F

from meterlake.llm import line_dedup
from meterlake.llm.edit_distance import (
    alphabet_projections,
    character_parity,
    edit_distance_within,
)
from meterlake.llm.line_dedup import dedupe_lines
from tests.llm.corpus import (
    assert_same_multiset,
    documents,
    edge_case_rows,
    generate_text,
    words,
)
from tests.support import create_df, physical_plan, collect_tuples

ALPHABET = "ab ]é語😀"


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def apply_random_edits(text, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice([*ALPHABET, "", "", ""])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def reference_dedup(texts, max_edits):
    seen = set()
    for doc_id, text in enumerate(texts):
        lines, removed, n_near = text.split("\n"), [], 0
        for line_no, line in (
            (line_no, line) for line_no, line in enumerate(lines) if words(line)
        ):
            candidates = (
                other
                for other in seen
                if min(len(line), len(other)) >= 20 and abs(len(line) - len(other)) < 4
            )
            if line in seen or any(
                levenshtein(line, other) <= max_edits for other in candidates
            ):
                removed.append(line_no)
                n_near += line not in seen
            seen.add(line)
        yield doc_id, "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        ), removed, n_near


@pytest.mark.parametrize("limit", [0, 1, 2, 5, 30])
def test_banded_distance_is_exact_and_prefilters_have_no_false_negatives(spark, limit):
    rng = random.Random(limit)
    texts = [
        "".join(rng.choices(ALPHABET[: rng.randint(1, 7)], k=n % 45))
        for n in range(600)
    ]
    pairs = [
        (text, apply_random_edits(text, rng.randint(0, 2 * limit + 2), rng))
        for text in texts
    ]
    left, right = F.col("left"), F.col("right")
    parity_distance = F.bit_count(
        character_parity(left).bitwiseXOR(character_parity(right))
    )
    projection_matches = F.zip_with(
        alphabet_projections(left, limit),
        alphabet_projections(right, limit),
        lambda a, b: a == b,
    )
    passes_prefilters = (parity_distance <= 2 * limit) & F.array_contains(
        projection_matches, True
    )
    result = create_df(spark, "left string, right string", pairs).withColumns(
        {
            "distance": edit_distance_within(left, right, limit),
            "passes": passes_prefilters,
        }
    )
    for left_text, right_text, distance, passed in collect_tuples(result):
        assert distance == min(levenshtein(left_text, right_text), limit + 1)
        assert passed or distance > limit


@pytest.mark.parametrize(
    ("max_edits", "is_crowded"), [(2, False), (2, True), (3, False)]
)
def test_removes_only_exact_and_near_duplicates_of_earlier_lines(
    spark, request, monkeypatch, max_edits, is_crowded
):
    if is_crowded:
        request.getfixturevalue("crowded")
        monkeypatch.setattr(line_dedup, "CROWDED_SEGMENT", 1)
        monkeypatch.setattr(line_dedup, "CHUNK_LINES", 2)
    rng = random.Random(max_edits)
    base_lines = [generate_text(n, 9)[: 19 + n % 16] for n in range(70)] + [
        "ab" * 12,
        "ok",
        "",
        " ",
    ]
    lines = [
        apply_random_edits(rng.choice(base_lines), rng.randint(0, 3), rng)
        for _ in range(260)
    ]
    lines += [f"Posted in the forum by {generate_text(n, 1)}" for n in range(40)]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    expected = list(reference_dedup(texts, max_edits))
    assert sum(row[3] for row in expected) > 50
    result = dedupe_lines(documents(spark, enumerate(texts)), max_edits).drop("source")
    assert sorted(collect_tuples(result)) == expected
    assert "Python" not in physical_plan(result)


def test_preserves_edge_case_rows_and_compares_long_lines_in_full(spark):
    long_line = generate_text("long", 30_000)
    rows = [
        *edge_case_rows(),
        (None, f"#{long_line[1:-1]}#", "odd"),
        (9999, f"{long_line[:-3]}###", "odd"),
    ]
    expected = [
        *((*row[:2], 0) for row in edge_case_rows()),
        (None, "", 1),
        (9999, f"{long_line[:-3]}###", 0),
    ]
    assert_same_multiset(
        collect_tuples(
            dedupe_lines(documents(spark, rows)), "doc_id", "text", "n_near"
        ),
        expected,
    )


@pytest.mark.parametrize("first_letter", "aаαあ😀")
def test_each_projection_is_selective_across_unicode_scripts(spark, first_letter):
    rng = random.Random(0)
    letters = [chr(ord(first_letter) + offset) for offset in range(25)]
    lines_df = create_df(
        spark,
        "line string",
        [("".join(rng.choices(letters, k=80)),) for _ in range(200)],
    )
    projections = [
        keys
        for (keys,) in collect_tuples(
            lines_df.select(alphabet_projections(F.col("line"), 2))
        )
    ]
    assert min(len(set(projection)) for projection in zip(*projections)) > 190
