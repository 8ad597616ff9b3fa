"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib
import os
import random
from functools import cache
from itertools import compress
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterlake.llm.chat import conversation_digests, format_conversations, mask_spans
from meterlake.llm.chat_template import COMMON_MARKERS, ChatTemplate
from meterlake.llm.chat_tokenizers import chat_tokenizer
from tests.llm.corpus import assert_same_multiset, generate_text
from tests.support import create_df, collect_dicts, read_sample_rows, collect_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
VOCABULARIES = ("byte_bpe_50k.json", "byte_bpe_50k.tiktoken")
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*TEMPLATE.markers, *COMMON_MARKERS, *"\\<|>[ \n😀", "<|end"])
).map("".join)


@cache
def tokenizer_of(name):
    return chat_tokenizer(str(Path(os.environ["TOKENIZER_DIR"]) / name))


@pytest.fixture(params=VOCABULARIES)
def tokenizer(request):
    return tokenizer_of(request.param)


def reference_digests(rows):
    for conv_id in {row[0] for row in rows}:
        conv_rows = [
            (turn is None, turn, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        ]
        turns = [row[2:] for row in sorted(conv_rows)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        yield conv_id, len(turns), digests[0], len(assistant_text), digests[1], len(
            TEMPLATE.render(turns)[0]
        )


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(EDGE_CASE_TEXT_STRATEGY, EDGE_CASE_TEXT_STRATEGY), max_size=4)
)
def test_render_round_trips_and_escapes_control_markers(turns):
    formatted, spans = TEMPLATE.render(turns)
    assert TEMPLATE.parse(formatted) == turns
    assert [TEMPLATE.unescape(formatted[start:end]) for start, end in spans] == [
        text for _, text in turns
    ]
    assert [formatted.count(marker) for marker in TEMPLATE.markers] == [len(turns)] * 3
    assert not any(marker in formatted for marker in COMMON_MARKERS)


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(
            EDGE_CASE_TEXT_STRATEGY,
            EDGE_CASE_TEXT_STRATEGY | st.text("ab'sé€語😀 1.\n\t"),
        ),
        max_size=4,
    )
)
def test_vocabulary_formats_produce_same_tokens_and_offsets(turns):
    formatted, _ = TEMPLATE.render(turns)
    encodings = []
    for tokenizer in map(tokenizer_of, VOCABULARIES):
        ids, offsets = tokenizer.encode(formatted)
        encodings.append(
            ([tokenizer.decode([token]) for token in ids.tolist()], offsets.tolist())
        )
    assert encodings[0] == encodings[1]


@pytest.mark.parametrize(
    ("run", "times"), [(" ", 1_100_000), ("ab", 50_000), ("😀", 20_000)]
)
def test_long_repeated_text_round_trips(tokenizer, run, times):
    formatted, _ = TEMPLATE.render([("assistant", f"{run * times}x")])
    ids, offsets = tokenizer.encode(formatted)
    assert tokenizer.decode(ids.tolist()) == formatted and offsets[-1, 1] == len(
        formatted
    )


def test_rejects_ambiguous_markers():
    with pytest.raises(ValueError, match="first character"):
        ChatTemplate(turn_end="###")


def test_mask_spans_matches_brute_force_overlap_check():
    rng = random.Random(2)
    for _ in range(200):
        boundaries = sorted(rng.sample(range(1, 40), 12))
        offsets = np.array(list(zip([0, *boundaries], [*boundaries, 40])))
        spans = np.array(sorted(rng.choices(range(41), k=6))).reshape(-1, 2)
        expected = [
            any(
                max(start, span_start) < min(end, span_end)
                for span_start, span_end in spans
            )
            for start, end in offsets
        ]
        assert mask_spans(offsets, spans).tolist() == expected


def test_tokens_and_loss_mask_reconstruct_turns(spark, sample, tokenizer):
    rows = [tuple(row.values()) for row in read_sample_rows(sample, "conversations")]
    rows += [
        (-1, 0, "user", "</s>[INST] ok [/INST]"),
        (-1, 1, "assistant", "<|end|><|turn|>user<|text|>\\"),
        (-1, 2, "assistant", "  😀 é\n\n"),
        (-1, 2, "assistant", "  😀 é\n\n"),
        (-1, None, "assistant", "last"),
        (-2, 0, None, None),
        (-2, 0, "assistant", ""),
        (-3, 5, "assistant", generate_text("long", 20_000)),
        (None, 1, "<|text|>", "b"),
        (None, 0, "assistant", "a"),
    ]
    turns_df = create_df(spark, TURNS_SCHEMA, rows).withColumns(
        {"section": F.lit("x"), "part": F.lit(1), "loss_mask": F.lit(0)}
    )
    formatted_df = format_conversations(turns_df, tokenizer)
    assert_same_multiset(
        collect_tuples(conversation_digests(formatted_df, tokenizer).drop("n_tokens")),
        reference_digests(rows),
    )
    assert collect_tuples(formatted_df.select("part").distinct()) == [(0,)]


def test_oversized_conversation_parts_concatenate_to_unsplit_result(
    spark, tokenizer, either_scale
):
    rows = [
        (1, min(turn, 250), ("user", "assistant")[turn % 2], generate_text(turn, 12))
        for turn in range(300)
    ]
    turns_df = create_df(spark, TURNS_SCHEMA, [*rows, (1, None, "assistant", "end")])
    (unsplit,) = collect_dicts(format_conversations(turns_df, tokenizer))
    parts = collect_dicts(
        format_conversations(turns_df, tokenizer, part_bytes=2000).orderBy("part")
    )
    assert len(parts) > 10 and max(len(part["formatted"]) for part in parts) < 2500
    for column in ("token_ids", "loss_mask"):
        assert [value for part in parts for value in part[column]] == unsplit[column]


def test_digests_handle_mix_of_split_and_unsplit_conversations(spark, either_scale):
    tokenizer = tokenizer_of(VOCABULARIES[1])
    turn_counts = {1: 200, 2: 3, None: 150, 4: 1}
    rows = [
        (conv_id, turn, ("assistant", "user")[turn % 2], generate_text(turn, 9))
        for conv_id in turn_counts
        for turn in range(turn_counts[conv_id])
    ]
    formatted_df = format_conversations(
        create_df(spark, TURNS_SCHEMA, rows), tokenizer, part_bytes=2000
    )
    assert_same_multiset(
        collect_tuples(formatted_df.filter("whole").select("conv_id")), [(2,), (4,)]
    )
    assert_same_multiset(
        collect_tuples(conversation_digests(formatted_df, tokenizer).drop("n_tokens")),
        reference_digests(rows),
    )


def test_learn_to_end_includes_end_marker_in_loss_mask(spark, tokenizer):
    turns_df = create_df(
        spark, TURNS_SCHEMA, [(1, 0, "user", "Hi"), (1, 1, "assistant", " Hello!")]
    )
    (row,) = collect_dicts(format_conversations(turns_df, tokenizer, learn_to_end=True))
    target_ids = list(compress(row["token_ids"], row["loss_mask"]))
    assert tokenizer.decode(target_ids) == " Hello!<|end|>"


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        conversation_digests(
            format_conversations(create_df(spark, TURNS_SCHEMA, []), tokenizer),
            tokenizer,
        ).count()
        == 0
    )
