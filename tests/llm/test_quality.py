"""Tests for text quality metrics and boilerplate removal."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from meterlake.llm.quality import (
    QualityRules,
    apply_quality_rules,
    compute_text_metrics,
)
from tests.llm.corpus import (
    assert_same_multiset,
    documents,
    edge_case_rows,
    generate_text,
    words,
)
from tests.support import physical_plan, collect_dicts, collect_tuples


def reference_metrics(text):
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text)
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "A ", "é#", "\n", "\n", "\t", "\r", "<😀>", " "]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(80)]
    texts += [
        "a a a",
        "a a a a",
        "x y z " * 20_000,
        *(row[1] or "" for row in edge_case_rows()),
    ]
    metrics_df = documents(spark, enumerate(texts)).select(
        "doc_id", compute_text_metrics(F.col("text")).alias("measures")
    )
    assert sorted(collect_tuples(metrics_df.select("doc_id", "measures.*"))) == [
        (doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_removes_per_host_boilerplate_and_rejects_mostly_boilerplate_documents(
    spark, either_scale
):
    legal_notice = generate_text("legal", 60)
    rows = [
        (
            n,
            f"{generate_text(n, 80)}\n\nPage  {7**n}\tOF the shop \n{legal_notice}",
            None,
        )
        for n in range(4)
    ]
    rows.append(
        (4, f"page 1 of the shop\n{legal_notice}\n{generate_text(4, 20)}", None)
    )
    rows += [
        (10 + n, f"{generate_text(10 + n, 20)}\n{legal_notice}", "blog")
        for n in range(4)
    ]
    rows += [(20 + n, generate_text("copied", 60), "blog") for n in range(9)]
    result = apply_quality_rules(documents(spark, rows))
    docs_by_id = {row["doc_id"]: row for row in collect_dicts(result)}

    assert [docs_by_id[n]["text"] for n in range(4)] == [
        f"{generate_text(n, 80)}\n" for n in range(4)
    ]
    assert docs_by_id[0]["removed_lines"] == [2, 3] and docs_by_id[0]["n_words"] == 145
    assert (
        docs_by_id[4]["text"],
        docs_by_id[4]["depleted"],
        docs_by_id[4]["base_failed"],
    ) == (generate_text(4, 20), True, False)
    assert [doc_id for doc_id, row in docs_by_id.items() if not row["kept"]] == [4]
    assert all(
        docs_by_id[doc_id]["text"] == text
        for doc_id, text, source in rows
        if source == "blog"
    )
    assert "Python" not in physical_plan(result)


def test_boilerplate_line_must_exceed_count_and_share_thresholds(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 60)}\n{'menu' if n < 6 else 'footer' if n < 11 else ''}",
        )
        for n in range(20)
    ]
    result = apply_quality_rules(
        documents(spark, rows), QualityRules(max_line_share=0.25)
    )
    assert sorted(collect_tuples(result.filter("removed_chars > 0"), "doc_id")) == [
        (n,) for n in range(6)
    ]


def test_preserves_edge_case_text_and_rejects_blank_documents(spark):
    result = apply_quality_rules(documents(spark, edge_case_rows()))
    assert_same_multiset(
        collect_tuples(result, "doc_id", "text", "kept"),
        [(*row[:2], len(words(row[1])) >= 50) for row in edge_case_rows()],
    )


def reference_verdicts(rows, rules):
    def normalize_line(line):
        return re.sub("[0-9]+", "0", " ".join(words(line))).lower()

    for doc_id, text, host in rows:
        host_texts = {
            other_text
            for _, other_text, other_host in rows
            if other_host == host and words(other_text)
        }
        doc_freq = Counter(
            line
            for host_text in host_texts
            for line in set(map(normalize_line, host_text.split("\n")))
        )
        threshold, lines = max(
            rules.max_line_documents, rules.max_line_share * len(host_texts)
        ), (text or "").split("\n")
        removed = [
            line_no
            for line_no, line in enumerate(lines)
            if words(line) and doc_freq[normalize_line(line)] > threshold
        ]
        yield doc_id, removed, sum(
            len(lines[line_no]) for line_no in removed
        ) > rules.max_removed_share * len(text or "")


def test_removed_lines_and_depleted_flag_match_reference(spark):
    rng = random.Random(2)
    rules = QualityRules(max_line_share=0.1)

    def generate_line():
        base_line = (
            f"{generate_text(int(rng.expovariate(0.05)), 3)} page {rng.randrange(999)}"
        )
        return rng.choice(
            [base_line, base_line.upper(), f"\t{base_line.replace(' ', '  ')} ", " "]
        )

    rows = [
        (
            doc_id,
            "\n".join(generate_line() for _ in range(rng.randint(1, 8))),
            rng.choice([*["web"] * 6, "blog", None]),
        )
        for doc_id in range(300)
    ]
    rows += [*((1000 + n, *rows[0][1:]) for n in range(50)), *edge_case_rows()]
    expected = list(reference_verdicts(rows, rules))
    result = apply_quality_rules(documents(spark, rows), rules)
    assert (
        0
        < sum(depleted for *_, depleted in expected)
        < sum(bool(removed) for _, removed, _ in expected)
    )
    assert_same_multiset(
        collect_tuples(result, "doc_id", "removed_lines", "depleted"), expected
    )
