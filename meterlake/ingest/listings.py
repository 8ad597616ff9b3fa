"""Parsing and validation of saved XML listing pages from the source blob store."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.fields import first_matching_label, null_if_empty
from meterlake.operators.projection import with_columns_no_pushdown

# XPath of each field relative to its Blob element. Children are matched by position, not by name.
BLOB_FIELD_XPATHS = {"url": "*[2]", "size": "*[3]/*[3]", "md5": "*[3]/*[7]"}
SIZE_PATTERN = r"^[0-9]{1,18}\z"

_BLOBS_XPATH = "//*[local-name() = 'Blob'][not(ancestor::*[local-name() = 'Blob'])]"
_SINGLE_ROOT_XPATH = "count(/*/*) = 2 and not(/*/text()[normalize-space()])"
# Matches an optional byte order mark, XML declaration, and DOCTYPE without an internal subset.
_PROLOG_PATTERN = (
    r"""\A\uFEFF?(?:<\?xml\s+version\s*=\s*(["'])[\w.]+\1"""
    r"""(?:\s+(?:encoding|standalone)\s*=\s*(["'])[\w.-]+\2)*\s*\?>)?"""
    r"(?:\s*<!DOCTYPE\s[^<>\[]*>)?"
)
_INVALID_XML_CHAR_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"
_UNPARSED_SECTION_PATTERN = r"(?s)<!--.*?-->|<\?.*?\?>|<!\[CDATA\[.*?\]\]>"
_BLOB_DELIMITER = "\x01"


def _wrap_and_validate_xml(pages: DataFrame) -> DataFrame:
    """Wrap each page's ``body`` in a new root element, or set it to null if the result is not well-formed.

    XPath fails the job on malformed XML, while ``from_xml`` only reports it. However, ``from_xml`` stops parsing at
    the end of the first element, so the wrapper has a random tag name that the page content cannot close early.
    """
    root_tag = f"page{uuid.uuid4().hex}"
    body = F.col("_framed")
    content = F.regexp_replace("body", _PROLOG_PATTERN, "")
    wrapped_xml = F.concat(
        F.lit(f"<{root_tag}>"),
        content,
        F.lit(f"<{root_tag}_end>true</{root_tag}_end></{root_tag}>"),
    )
    parsed = F.from_xml(
        body,
        f"{root_tag}_end boolean, {root_tag} string",
        {"columnNameOfCorruptRecord": root_tag},
    )
    is_well_formed = ~body.rlike(_INVALID_XML_CHAR_PATTERN) & (
        parsed == F.struct(F.lit(True), F.lit(None).cast("string"))
    )
    # XPath returns only the first part of text that continues into a CDATA section, so separate them with XML comments.
    separated_xml = F.when(
        body.contains("<![CDATA["),
        F.regexp_replace(body, _UNPARSED_SECTION_PATTERN, "<!---->$0<!---->"),
    )
    wrapped_df = with_columns_no_pushdown(pages, {"_framed": wrapped_xml}).drop("body")
    return with_columns_no_pushdown(
        wrapped_df, {"body": F.when(is_well_formed, separated_xml.otherwise(body))}
    ).drop("_framed")


def _extract_blob_values(body: Column, field_xpath: str) -> Column:
    """Extract each Blob's text at ``field_xpath``, or an empty string if missing.

    XPath returns null for the Blob element itself, which acts as the delimiter between blobs.
    """
    nodes = F.xpath(
        body,
        F.lit(
            f"{_BLOBS_XPATH} | {_BLOBS_XPATH}/{field_xpath}/text()[not(preceding-sibling::*)]"
        ),
    )
    return F.regexp_extract_all(
        F.array_join(nodes, "", _BLOB_DELIMITER),
        F.lit(f"{_BLOB_DELIMITER}([^{_BLOB_DELIMITER}]*)"),
    )


def validate_blobs(pages: DataFrame) -> DataFrame:
    """The ``url``, ``size`` and ``md5`` of each Blob, with its ``blob_index`` and the page's other columns.

    Pages that are not well-formed (``blob_index`` null) and blobs that lack a usable value have a ``reason``.
    A page that defines entities of its own counts as broken, so that none can make the parser fetch or expand any.
    """
    metadata_columns = [name for name in pages.columns if name != "body"]
    body = F.col("body")
    values = F.arrays_zip(
        *(
            _extract_blob_values(body, path).alias(name)
            for name, path in BLOB_FIELD_XPATHS.items()
        )
    )
    blobs = F.when(F.xpath_boolean(body, F.lit(_SINGLE_ROOT_XPATH)), values)
    reason = first_matching_label(
        {
            "broken_page": F.col("broken"),
            **{f"no_{name}": F.col(name).isNull() for name in BLOB_FIELD_XPATHS},
            "bad_size": ~F.col("size").rlike(SIZE_PATTERN),
        }
    )
    return (
        with_columns_no_pushdown(_wrap_and_validate_xml(pages), {"blobs": blobs})
        .withColumn("broken", F.col("blobs").isNull())
        .select(
            *metadata_columns,
            "broken",
            F.posexplode_outer("blobs").alias("blob_index", "blob"),
        )
        .filter(F.col("broken") | F.col("blob_index").isNotNull())
        .withColumns(
            {name: null_if_empty(F.col("blob")[name]) for name in BLOB_FIELD_XPATHS}
        )
        .withColumns({"reason": reason, "size": F.col("size").try_cast("long")})
        .drop("broken", "blob")
    )


def get_valid_blobs(pages: DataFrame) -> DataFrame:
    """Return the blobs that pass :func:`validate_blobs`."""
    return validate_blobs(pages).filter(F.col("reason").isNull()).drop("reason")
