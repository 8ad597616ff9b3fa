"""Contract tests for all operators: empty input, and extra columns whose names collide with the operator's own."""

import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from meterlake.llm import sieve
from meterlake.llm.batches import broadcast_by_value
from meterlake.llm.chat_template import ChatTemplate
from meterlake.llm.decontamination import find_contamination
from meterlake.llm.language_model import score_documents, train_language_model
from meterlake.llm.licenses import scan_licenses
from meterlake.llm.line_dedup import dedupe_lines
from meterlake.llm.mixing import mix_sources
from meterlake.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from meterlake.llm.quality import apply_quality_rules
from meterlake.llm.scratch import ScratchSpace
from meterlake.llm.sharding import shuffle_into_shards
from meterlake.llm.substring_dedup import dedupe_substrings
from meterlake.storage import exists, shared_folder
from tests.llm.corpus import documents, generate_text
from tests.support import create_df, physical_plan, collect_dicts, collect_tuples

# Each operator paired with one of its output columns.
OPERATORS = {
    "quality": (apply_quality_rules, "kept"),
    "mixing": (lambda docs: mix_sources(docs, {"web": 1}).documents(), "epoch"),
    "near_duplicates": (drop_near_duplicates, "doc_id"),
    "licenses": (scan_licenses, "licenses"),
    "language_model": (
        lambda docs: score_documents(docs, train_language_model(docs, passes=1)),
        "score",
    ),
    "substring_dedup": (dedupe_substrings, "removed_words"),
    "decontamination": (
        lambda docs: find_contamination(
            docs,
            create_df(docs.sparkSession, "item_id long, text string", [(1, "a b")]),
        ),
        "n_hit",
    ),
    "sharding": (lambda docs: shuffle_into_shards(docs, 4), "slot"),
    "line_dedup": (dedupe_lines, "n_near"),
}
INTERNAL_COLUMN_NAMES = "doc_key line line_no size count origin cell hits sums found cut row_id carried_0 _salt a.b".split()


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    operator, output_column = OPERATORS[name]
    result_df = operator(documents(spark, []))
    assert output_column in result_df.columns and collect_dicts(result_df) == []


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_extra_columns_and_overwrites_output_columns(spark, name):
    operator, output_column = OPERATORS[name]
    docs = documents(spark, [(n, generate_text(n, 60)) for n in range(3)])
    extra_columns = dict.fromkeys(
        [*INTERNAL_COLUMN_NAMES, *{output_column.upper()} - {"DOC_ID"}], F.lit("mine")
    )
    result_df = operator(docs.withColumns(extra_columns))
    rows = collect_dicts(result_df)
    assert [column.lower() for column in result_df.columns].count(output_column) == 1
    assert len(rows) == 3 and all(row[output_column] != "mine" for row in rows)
    assert {row[column] for row in rows for column in INTERNAL_COLUMN_NAMES} == {"mine"}


REPORTS = {
    "groups": near_duplicate_groups,
    "taken": lambda docs: mix_sources(docs, {"web": 1}).taken(),
    "blocks": lambda docs: mix_sources(docs, {"web": 1}, block_words=60).blocks(),
}


@pytest.mark.parametrize("name", REPORTS)
def test_report_ignores_extra_columns_and_handles_empty_input(spark, name):
    empty_df = REPORTS[name](documents(spark, []))
    docs = documents(spark, [(n, generate_text(n, 60)) for n in range(3)])
    extra_columns = dict.fromkeys(
        {*INTERNAL_COLUMN_NAMES, *empty_df.columns} - {*docs.columns}, F.lit("mine")
    )
    rows = collect_tuples(REPORTS[name](docs.withColumns(extra_columns)))
    assert (
        collect_dicts(empty_df) == []
        and len(rows) == 3
        and not any("mine" in row for row in rows)
    )


@pytest.mark.parametrize("words", [1, 10, sieve.MAX_WORDS])
def test_bloom_join_is_exact_regardless_of_filter_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    left_df = spark.range(2000)
    right_df = spark.range(0, 2000, 10).withColumn("half", F.col("id") / 2)
    assert sorted(collect_tuples(sieve.bloom_left_join(left_df, right_df, "id"))) == [
        (n, None if n % 10 else n / 2) for n in range(2000)
    ]
    assert (
        words <= 10
        or sieve.split_by_bloom_filter(left_df, right_df, "id")[0].count() < 260
    )
    assert (
        "Union" in physical_plan(sieve.bloom_left_join(left_df, right_df, "id"))
    ) == (words > 1)


def test_broadcast_value_unpickles_without_importing_package(spark, tmp_path):
    broadcast = broadcast_by_value(spark, ChatTemplate())
    script = f"import pickle, sys; pickle.load(open({broadcast._path!r}, 'rb')).escape(''); print(*sys.modules)"
    assert b"meterlake" not in subprocess.check_output(
        [sys.executable, "-c", script], cwd=tmp_path
    )


def test_scratch_tables_use_shared_folder_and_are_deleted_on_exit(spark):
    with ScratchSpace() as scratch:
        (path,) = scratch.table(spark.range(3, numPartitions=1)).inputFiles()
        assert shared_folder(spark).removeprefix("file:") in path and exists(
            spark, path
        )
    assert not exists(spark, path)
