"""Tests for cross-tokenizer alignment against the upstream libraries and a linear scan of token end offsets."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterlake.llm import runs
from meterlake.llm.byte_tokenizers import byte_tokenizer, encode_with_tokenizers
from meterlake.llm.shared_cuts import find_group_bounds
from meterlake.llm.token_alignment import align_tokens, groups_digest, token_groups
from meterlake.llm.token_links import HEAD_PAIRS, count_links, score_alignments
from tests.llm.corpus import (
    assert_same_multiset,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.support import collect_dicts, read_sample_rows, collect_tuples, write_table

METRIC_COLUMNS = (
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups_sha256",
)
# Synthetic texts with special tokens, unusual whitespace, and runs where the two tokenizers rarely share a boundary.
EDGE_CASE_TEXTS = [
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "a ▁ mark that reads as a space",
    " ",
    "  two  spaces   x   y 　z   \n\n \n it's 's 'll\r\n\x00 \x1c ",
    "日本語のテキスト 😀😀 ǅ é �",
    "=" * 3001 + " " * 2500 + "x" + "\n" * 2001 + "ab" * 2000,
    "0" * 700 + " " + "rn" * 900 + " rnrn " + "re" * 40,
]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _load_tokenizers():
    return tuple(byte_tokenizer(_path(name)) for name in runs.ALIGNED_VOCABULARIES)


@cache
def _load_reference_tokenizers():
    hf_tokenizer = Tokenizer.from_file(_path("byte_bpe_50k.json"))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer, sentencepiece.SentencePieceProcessor(
        model_file=_path("piece_bpe_32k.model")
    )


def reference_groups(text):
    """Return the full text's alignment groups as pairs of token ID lists. Byte-level tokens have one character per byte."""
    hf_tokenizer, sp_tokenizer = _load_reference_tokenizers()
    a_encoding = hf_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = sp_tokenizer.encode(text or "")
    pieces = [
        (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in map(sp_tokenizer.id_to_piece, b_ids)
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        return []
    a_ids = a_encoding.ids
    a_ends = {
        end: count
        for count, end in enumerate(accumulate(map(len, a_encoding.tokens), initial=0))
    }
    bounds = [
        (a_ends[end], count)
        for count, end in enumerate(accumulate(map(len, pieces), initial=0))
        if end in a_ends
    ]
    return [
        (a_ids[a_start:a_end], b_ids[b_start:b_end])
        for (a_start, b_start), (a_end, b_end) in pairwise(bounds)
    ]


def reference_links(groups):
    return Counter(link for a_ids, b_ids in groups for link in product(a_ids, b_ids))


def reference_scores(rows):
    doc_groups = [(row[0], reference_groups(row[1])) for row in rows]
    doc_links = [reference_links(groups) for _, groups in doc_groups]
    doc_freq = Counter(pair for links in doc_links for pair in links)
    max_doc_freq = defaultdict(int)
    for (a_id, _), count in doc_freq.items():
        max_doc_freq[a_id] = max(max_doc_freq[a_id], count)
    for (doc_id, groups), links in zip(doc_groups, doc_links):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        yield (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                occurrences
                for pair, occurrences in links.items()
                if doc_freq[pair] == max_doc_freq[pair[0]]
            ),
            sum(occurrences * doc_freq[pair] for pair, occurrences in links.items()),
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        )


@pytest.mark.parametrize("density", [0.02, 0.3, 0.9])
def test_group_bounds_match_shared_token_boundaries(density):
    rng = random.Random(density)
    text_ends = list(accumulate(rng.choice([0, 1, 2, 7, 900]) for _ in range(60)))
    a_ends, b_ends = (
        np.array(
            [
                end
                for end in range(1, text_ends[-1] + 1)
                if end in text_ends or rng.random() < density
            ]
        )
        for _ in "ab"
    )
    a_bounds, b_bounds = find_group_bounds(
        a_ends, b_ends, np.searchsorted(a_ends, [0, *text_ends], "right")
    )
    assert (
        a_ends[a_bounds[1:] - 1].tolist()
        == b_ends[b_bounds[1:] - 1].tolist()
        == sorted({*a_ends} & {*b_ends})
    )


def test_interval_without_shared_boundary_forms_one_group():
    a_ends = np.arange(2, 200_001, 2)
    b_ends = np.append(np.arange(1, 200_000, 2), 200_000)
    assert [
        bounds.tolist()
        for bounds in find_group_bounds(a_ends, b_ends, np.array([0, 100_000]))
    ] == [[0, 100_000], [0, 100_001]]


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.text("ab 's1.é \n\t \u0085 　の€▁", max_size=24), max_size=6))
def test_per_word_encoding_matches_full_text_encoding(texts):
    encoded = [
        ids.to_pylist()
        for ids in encode_with_tokenizers(
            pa.array(texts, pa.string()), *_load_tokenizers()
        )
    ]
    assert encoded == [
        [
            [token_id for group in reference_groups(text) for token_id in group[side]]
            for text in texts
        ]
        for side in (0, 1)
    ]


def test_token_groups_match_reference(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *(row[:2] for row in edge_case_rows())]
    aligned_df = align_tokens(documents(spark, rows), *_load_tokenizers())
    doc_groups = collect_tuples(
        aligned_df.select("doc_id", token_groups(F.col("alignment")))
    )
    actual = [
        (doc_id, [(group["a_ids"], group["b_ids"]) for group in groups])
        for doc_id, groups in doc_groups
    ]
    assert_same_multiset(
        actual, [(doc_id, reference_groups(text)) for doc_id, text in rows]
    )
    assert (
        dict(actual)[1] == []
        and max(len(a) * len(b) for _, groups in actual for a, b in groups) > 1000
    )


@pytest.mark.parametrize("head_pairs", [0, 300, HEAD_PAIRS])
def test_scores_match_reference_regardless_of_broadcast_limit(spark, head_pairs):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((100 + n, generate_text(n % 9, 40)) for n in range(20)),
        *edge_case_rows(),
    ]
    aligned_df = align_tokens(documents(spark, rows), *_load_tokenizers())
    hashed_df = aligned_df.withColumn(
        "groups_sha256", groups_digest(F.col("alignment"))
    )
    assert_same_multiset(
        collect_tuples(
            score_alignments(hashed_df, count_links(aligned_df), head_pairs),
            *METRIC_COLUMNS,
        ),
        reference_scores(rows),
    )


def test_counts_pairs_once_per_document_and_marks_all_ties_as_best(spark):
    links_df = count_links(
        align_tokens(
            documents(spark, [(1, "the the the 12"), (2, "the")]), *_load_tokenizers()
        )
    )
    (word_pair,), number_pairs = reference_links(
        reference_groups("the")
    ), reference_links(reference_groups("12"))
    assert len(number_pairs) == 3
    assert sorted(collect_tuples(links_df)) == sorted(
        [(*word_pair, 2, True), *((*pair, 1, True) for pair in number_pairs)]
    )
    unseen_scores_df = score_alignments(
        align_tokens(documents(spark, [(3, "the house")]), *_load_tokenizers()),
        links_df,
    )
    assert collect_tuples(unseen_scores_df, "n_links", "n_best", "count_sum") == [
        (2, 1, 2)
    ]


def test_passes_through_extra_columns_and_overwrites_on_name_collision(spark):
    extra_columns = dict.fromkeys(
        ["ALIGNMENT", "N_Best", "sums", "row_id", "pair", "carried_0", "a.b"],
        F.lit("mine"),
    )
    aligned_df = align_tokens(
        documents(spark, [(1, "the house")]).withColumns(extra_columns),
        *_load_tokenizers(),
    )
    (row,) = collect_dicts(score_alignments(aligned_df, count_links(aligned_df)))
    assert (
        row["n_best"] == 2
        and [name for name, value in row.items() if value == "mine"]
        == list(extra_columns)[2:]
    )


def test_tokenizer_alignment_run_matches_reference(spark, sample, tmp_path):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(sample, "documents")
    ]
    result = runs.tokenizer_alignment(spark, sample)
    assert result.dtypes == [
        *((name, "bigint") for name in METRIC_COLUMNS[:-1]),
        ("groups_sha256", "string"),
    ]
    assert_same_multiset(collect_tuples(result), reference_scores(rows))
    write_table(tmp_path / "documents.parquet", "doc_id long, text string", [])
    assert collect_tuples(runs.tokenizer_alignment(spark, str(tmp_path))) == []


def test_rejects_vocabulary_that_drops_whitespace():
    with pytest.raises(ValueError, match="do not spell"):
        byte_tokenizer(_path("word_bpe_49k.json"))
