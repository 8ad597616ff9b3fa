"""Tests comparing Spark's listing page parsing with Python's XML parser. The corrupted pages are synthetic."""

import random
from xml.etree import ElementTree

from meterlake.ingest.listings import validate_blobs
from tests.support import (
    make_blob_xml,
    create_df,
    make_listing_page,
    physical_plan,
    read_sample_rows,
    collect_tuples,
)

PAGE = make_listing_page(
    make_blob_xml("a&amp;&#233;", 1, "x"),
    "<Blob/>",
    make_blob_xml(" b\r\n", 22, "y<!-- note -->z"),
)
EDGE_CASE_PAGES = [
    *(
        PAGE + suffix
        for suffix in (
            "",
            "\n",
            "<!-- end -->",
            "<?done?>",
            "junk",
            "<Listing/>",
            "</Listing>",
            PAGE,
            "<!--",
        )
    ),
    *(prefix + PAGE for prefix in ("﻿", " ", "junk")),
    *(
        make_listing_page(make_blob_xml(url, 1, "x"))
        for url in ("a&b", "&nbsp;", "&#1;", "\x01", "￿", "]]>", "😀", "a<i/>b")
    ),
    make_listing_page(
        make_blob_xml("]]<![CDATA[]]>><![CDATA[<!--]]>-->", 1, "<!-- <![CDATA[ -->x")
    ),
    f'<!DOCTYPE a SYSTEM "file:///none"><a xmlns="urn:x" b="1"><a><?p?><a>{make_blob_xml("u", 1, "x")}</a></a></a>',
    f'<p:Blob xmlns:p="urn:x">{make_blob_xml("u", 1, "x")[6:-7]}</p:Blob>',
    '<a b="1" b="2"/>',
    "<a><b></a></b>",
    "text",
    " ",
    "",
    None,
]


def reference_blobs(body):
    def get_nested_text(element, child_indices):
        for child_index in child_indices:
            if child_index >= len(element):
                return None
            element = element[child_index]
        return element.text

    try:
        blobs = [
            node
            for node in ElementTree.fromstring(body or "").iter()
            if node.tag.rpartition("}")[2] == "Blob"
        ]
    except ElementTree.ParseError:
        return [(None, None, None)]
    return [
        (index, get_nested_text(blob, [1]), get_nested_text(blob, [2, 6]))
        for index, blob in enumerate(blobs)
    ]


def _make_corrupted_page(rng):
    start = rng.randrange(PAGE.index("<Listing>"), len(PAGE))
    end = start + rng.choice([0, 1, 9, len(PAGE)])
    return (
        PAGE[:start]
        + rng.choice(["", "<", ">", "&", "</", "<b>", "</U>", " "])
        + PAGE[end:]
    )


def test_parsing_matches_reference_parser_without_python_udfs(spark, sample):
    rng = random.Random(0)
    bodies = [*EDGE_CASE_PAGES, *(_make_corrupted_page(rng) for _ in range(400))]
    bodies += [row["body"] for row in read_sample_rows(sample, "listing_pages")]
    validated_df = validate_blobs(create_df(spark, "listing_pages", enumerate(bodies)))
    blobs_by_page = [[] for _ in bodies]
    for page_no, *values in collect_tuples(
        validated_df, "page_no", "blob_index", "url", "md5"
    ):
        blobs_by_page[page_no].append(tuple(values))
    assert [
        (body, blobs)
        for body, blobs in zip(bodies, blobs_by_page)
        if blobs != reference_blobs(body)
    ] == []
    assert "Python" not in physical_plan(validated_df)


def test_rejects_page_with_entity_declarations(spark):
    page = f'<!DOCTYPE a [<!ENTITY e SYSTEM "file:///etc/hostname">]><a>{make_blob_xml("&e;", 1, "x")}</a>'
    assert collect_tuples(
        validate_blobs(create_df(spark, "listing_pages", [(1, page)])), "reason"
    ) == [("broken_page",)]
