"""Tests for paragraph and substring deduplication against a brute-force reference."""

import random

import pyarrow as pa
import pytest

from meterlake.llm import paragraphs
from meterlake.llm.columns import AliasedFrame
from meterlake.llm.paragraphs import band_keys, find_duplicate_paragraphs, tune_banding
from meterlake.llm.substring_dedup import dedupe_substrings
from tests.llm.corpus import (
    assert_same_multiset,
    component_labels,
    documents,
    lower,
    edge_case_rows,
    generate_text,
    shingle_set,
    similar_pairs,
    replace_words,
    words,
)
from tests.support import collect_dicts, collect_tuples

SHARED_PASSAGE = generate_text("guest", 60)


def repetitive_texts():
    rng = random.Random(6)
    base = generate_text("base", 240)
    passage = generate_text("passage", 130).split()
    # These edits change every 50-word window, so only paragraph similarity can detect the duplicates.
    texts = [f"intro\n{base}\n{generate_text(0, 60)}"]
    texts += [
        f"{generate_text(n, 9)}\n{replace_words(base, range(45, 200, 49), n)}\nend"
        for n in range(1, 6)
    ]
    texts += [replace_words(base, range(5, 240, 12), "far")]
    texts += [
        replace_words(generate_text("crowd", 150), [rng.randrange(150)], n)
        for n in range(20)
    ]
    for n, (start, end) in enumerate(
        [(0, 100), (0, 49), (50, 100), (20, 130), (70, 130), (0, 130)]
    ):
        texts.append(
            f"{generate_text(f'before {n}', 40 + n)} {' '.join(passage[start:end])} {generate_text(f'after {n}', 90)}"
        )
    texts += ["\n".join(generate_text(f"short {n}", 8) for n in range(9))] * 2
    # The first occurrence of this passage is removed with its near-duplicate paragraph, so the second must be kept.
    texts += [
        generate_text("host", 400),
        f"{generate_text('host', 400)} {SHARED_PASSAGE}",
        f"{generate_text('far', 70)} {SHARED_PASSAGE} {generate_text('on', 70)}",
    ]
    texts += [
        f"{generate_text('host', 400)}\n{generate_text('last', 30)} {SHARED_PASSAGE}"
    ]
    return [
        *texts,
        "A " * 70,
        "a " * 300,
        generate_text("twice", 60) + "\n" + generate_text("twice", 60),
    ]


def reference_remaining_words(texts):
    lines = [
        (doc_id, line_no, line)
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate(text.split("\n"))
    ]
    lines = [line for line in lines if len(words(line[2])) >= 50]
    labels = component_labels(
        len(lines), similar_pairs([shingle_set(line[2], 5) for line in lines], 80)
    )
    removed = {
        line[:2] for line, label in zip(lines, labels) if lines[label][0] != line[0]
    }
    seen = set()
    for doc_id, text in enumerate(texts):
        remaining_lines = [
            line
            for line_no, line in enumerate(text.split("\n"))
            if (doc_id, line_no) not in removed
        ]
        doc_words = words(" ".join(remaining_lines))
        windows = [
            tuple(map(lower, doc_words[start : start + 50]))
            for start in range(len(doc_words) - 49)
        ]
        repeated_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(50)
        }
        seen.update(windows)
        yield [
            word for pos, word in enumerate(doc_words) if pos not in repeated_positions
        ]


def test_tuned_banding_meets_target_recall_at_threshold():
    banding = tune_banding(0.8, 0.99)
    assert (
        banding.recall(0.8)
        >= 0.99
        > banding._replace(bands=banding.bands - 1).recall(0.8)
    )
    pairs = [
        (text := generate_text(n, 94), replace_words(text, [20, 60], n))
        for n in range(1500)
    ]
    left, right = (shingle_set(text, 5) for text in pairs[0])
    assert len(left & right) / len(left | right) == 0.8
    keys = [
        band_keys(pa.array(side), 5, 50, banding).to_pylist() for side in zip(*pairs)
    ]
    assert sum(
        bool(set(left_keys) & set(right_keys)) for left_keys, right_keys in zip(*keys)
    ) >= 0.98 * len(pairs)
    assert not set(keys[0][0]) & {key for text_keys in keys[0][1:] for key in text_keys}


@pytest.mark.parametrize("is_crowded", [False, True])
def test_removes_only_later_occurrences(spark, request, monkeypatch, is_crowded):
    if is_crowded:
        request.getfixturevalue("crowded")
        monkeypatch.setattr(paragraphs, "BUCKET_PARAGRAPHS", 3)
    texts = repetitive_texts()
    result = sorted(
        collect_dicts(dedupe_substrings(documents(spark, enumerate(texts)))),
        key=lambda row: row["doc_id"],
    )
    assert [words(row["text"]) for row in result] == list(
        reference_remaining_words(texts)
    )
    assert [row["removed_paragraphs"] for row in result[:7]] == [
        [],
        [1],
        [1],
        [1],
        [1],
        [1],
        [],
    ]
    assert sum(row["text"].count(SHARED_PASSAGE) for row in result) == 1
    for text, row in zip(texts, result):
        removed_substrings = [
            text[span["start"] : span["end"]] for span in row["removed_spans"]
        ]
        assert len(text) == len(row["text"]) + sum(map(len, removed_substrings))
        assert row["removed_words"] == len(words(" ".join(removed_substrings)))


@pytest.mark.parametrize("bucket_paragraphs", [1, 8, 1000])
def test_paragraphs_match_on_band_and_similarity_regardless_of_bucket_limit(
    spark, monkeypatch, bucket_paragraphs
):
    monkeypatch.setattr(paragraphs, "BUCKET_PARAGRAPHS", bucket_paragraphs)
    # With recall this low, many similar paragraphs share no LSH band. Uppercase duplicates fill the buckets.
    rng, banding, texts = random.Random(7), tune_banding(0.8, 0.0001), []
    for name, num_edits, count in (("close", 1, 40), ("loose", 2, 7), ("far", 3, 7)):
        for n in range(count):
            text = replace_words(
                generate_text(name, 130), rng.sample(range(130), num_edits), n
            )
            texts += [text, text.upper()]
    bands = list(map(set, band_keys(pa.array(texts), 5, 50, banding).to_pylist()))
    pairs = list(similar_pairs([shingle_set(text, 5) for text in texts], 80))
    labels = component_labels(
        len(texts), [(i, j) for i, j in pairs if bands[i] & bands[j]]
    )
    assert (
        banding.bands > 1
        and len(set(labels)) > len(set(component_labels(len(texts), pairs))) + 20
    )

    aliased_docs = AliasedFrame(documents(spark, enumerate(texts)))
    duplicates_df = find_duplicate_paragraphs(aliased_docs, 50, 5, 0.8, 0.0001)
    duplicate_ids_df = (
        aliased_docs.keyed()
        .join(duplicates_df, "doc_key")
        .select(aliased_docs["doc_id"])
    )
    assert sorted(collect_tuples(duplicate_ids_df)) == [
        (doc_id,) for doc_id, label in enumerate(labels) if label != doc_id
    ]


def test_preserves_edge_case_rows_and_orders_null_ids_last(spark):
    rows = [*edge_case_rows(), (None, generate_text("repeated", 70), "odd")]
    expected = [*((*row[:2], 0) for row in edge_case_rows()), (None, "", 70)]
    assert_same_multiset(
        collect_tuples(
            dedupe_substrings(documents(spark, rows)), "doc_id", "text", "removed_words"
        ),
        expected,
    )
