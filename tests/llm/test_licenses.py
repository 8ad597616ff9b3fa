"""Tests for license detection, using notices embedded in synthetic text."""

import random
import textwrap
from pathlib import Path

import pytest

from meterlake.llm.license_templates import (
    DEFAULT_TEMPLATES,
    GPL_NOTICE,
    LicenseTemplate,
)
from meterlake.llm.licenses import _align, _ParsedTemplate, scan_licenses
from tests.llm.corpus import (
    assert_same_multiset,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.support import collect_dicts, read_sample_rows, collect_tuples

MIT_TEXT = DEFAULT_TEMPLATES[0].example
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}


def scan_findings(spark, texts, **options):
    scanned_df = scan_licenses(documents(spark, enumerate(texts)), **options)
    return [
        row["findings"]
        for row in sorted(collect_dicts(scanned_df), key=lambda row: row["doc_id"])
    ]


def scan_license_names(spark, texts):
    scanned_df = scan_licenses(documents(spark, enumerate(texts)))
    return [
        names for _, names in sorted(collect_tuples(scanned_df, "doc_id", "licenses"))
    ]


def test_identifies_each_template_regardless_of_formatting(spark):
    def format_as_comment(text):
        return textwrap.indent(
            textwrap.fill(text.upper(), 40, break_long_words=False), " * "
        )

    for formatter in (str, format_as_comment):
        texts = [
            f"{generate_text(n, 300)}\n{formatter(template.example)}\n{generate_text(-n, n)}"
            for n, template in enumerate(DEFAULT_TEMPLATES)
        ]
        actual = [
            [(finding["license"], finding["differences"]) for finding in findings]
            for findings in scan_findings(spark, texts)
        ]
        assert actual == [[(template.license, [])] for template in DEFAULT_TEMPLATES]


def test_reports_modified_wording_and_ignores_non_matching_text(spark):
    modified_text = MIT_TEXT.replace("free of charge", "for a fee").replace(
        "sublicense, ", ""
    )
    non_matching_texts = [
        "Released under the XYZ License.",
        "Licensed under CC BY-NC 9.0.",
        "Seats reserved. All rights apply.",
    ]
    (finding,), *other_findings = scan_findings(
        spark, [modified_text, *non_matching_texts, MIT_TEXT[:500]]
    )
    assert finding["license"] == "MIT" and finding["saved_bytes"] > 300
    assert [tuple(difference.values()) for difference in finding["differences"]] == [
        ("free of charge", "for a fee"),
        ("sublicense", ""),
    ]
    assert other_findings == [[]] * 4


def test_template_differences_determine_license_name(spark):
    def make_gnu_notice(name, version):
        return LicenseTemplate(
            "", GPL_NOTICE.format(name=name, version=version)
        ).example

    cases = {
        MIT_TEXT.replace("without restriction", "for non-commercial purposes only"): [
            "MIT-modified"
        ],
        "All rights reserved. "
        + MIT_TEXT.replace("AUTHORS OR COPYRIGHT HOLDERS", "EXAMPLE WORKS, LTD."): [
            "MIT"
        ],
        make_gnu_notice("GNU Library General Public License", "2"): [
            "LGPL-2.0-or-later"
        ],
        make_gnu_notice("GNU General Public License", "7"): ["Unknown"],
        make_gnu_notice("GNU Odd General Public License", "3"): ["Unknown"],
        "SPDX-License-Identifier: GPL-3.0-only": ["GPL-3.0-only"],
        "SPDX-License-Identifier: MIT-0": [],
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": [
            "CC-BY-NC-4.0"
        ],
    }
    assert scan_license_names(spark, cases) == list(cases.values())


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="this system keeps no license texts"
)
def test_identifies_full_text_of_common_licenses(spark):
    expected = {
        name: [name] for name in ("Apache-2.0", "CC0-1.0", "MPL-1.1", "MPL-2.0")
    }
    expected |= {
        "Artistic": ["Artistic-1.0"],
        "BSD": ["BSD-3-Clause"],
        "LGPL-3": ["LGPL-3.0"],
    }
    # These licenses end with their recommended "or later" notice, which is also detected.
    for name in (
        "GPL-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.0",
        "LGPL-2.1",
        "GFDL-1.2",
        "GFDL-1.3",
    ):
        expected[name.removesuffix(".0")] = [name, f"{name}-or-later"]
    installed = [name for name in expected if (SYSTEM_LICENSES / name).exists()]
    actual = scan_license_names(
        spark, [(SYSTEM_LICENSES / name).read_text() for name in installed]
    )
    assert dict(zip(installed, actual)) == {name: expected[name] for name in installed}


def test_cue_and_compression_filters_have_high_recall_against_exhaustive_alignment(
    spark,
):
    rng = random.Random(0)
    template_words = [
        _ParsedTemplate.of(template).words for template in DEFAULT_TEMPLATES
    ]
    texts = []
    for seed, words in enumerate(
        [tokens for tokens in template_words if len(tokens) >= 10] * 3
    ):
        edit_positions = rng.sample(
            range(len(words)), rng.randint(1, len(words) // 10 + 1)
        )
        edited_words = (
            "other" if position in edit_positions else word
            for position, word in enumerate(words)
        )
        texts.append(
            " ".join([generate_text(seed, 20), *edited_words, generate_text(-seed, 20)])
        )
    aligned = [
        any(
            _align(tokens, text.split())[0] <= len(tokens) // 10
            for tokens in template_words
        )
        for text in texts
    ]
    detected = [
        bool(findings)
        for findings, is_aligned in zip(scan_findings(spark, texts), aligned)
        if is_aligned
    ]
    assert len(detected) > 30 and sum(detected) >= 0.9 * len(detected)


def test_finds_all_notices_in_long_text_with_correct_offsets(spark):
    text = (
        f"😀 {generate_text(1, 30_000)} " + " ".join(list(NOTICES) * 20) + MIT_TEXT * 3
    )
    (findings,) = scan_findings(spark, [text])
    assert [finding["license"] for finding in findings] == list(
        NOTICES.values()
    ) * 20 + ["MIT"] * 3
    assert text[findings[4]["start"] : findings[4]["end"]] == "All rights reserved"


def test_sample_results_match_substring_search(spark, sample):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(sample, "documents")
    ] + edge_case_rows()
    expected = [
        (
            row[0],
            sorted(
                name for notice, name in NOTICES.items() if notice in (row[1] or "")
            ),
        )
        for row in rows
    ]
    assert any(names for _, names in expected)
    assert_same_multiset(
        collect_tuples(scan_licenses(documents(spark, rows)), "doc_id", "licenses"),
        expected,
    )


def test_custom_templates_require_cue(spark):
    custom_templates = [
        LicenseTemplate("House", "For internal use of the lighthouse only")
    ]
    with pytest.raises(ValueError, match="no cue"):
        scan_findings(spark, [], templates=custom_templates)
    ((finding,),) = scan_findings(
        spark,
        ["for INTERNAL use of the lighthouse only!"],
        templates=custom_templates,
        cues=["internal"],
    )
    assert (finding["license"], finding["start"], finding["end"]) == ("House", 0, 39)
