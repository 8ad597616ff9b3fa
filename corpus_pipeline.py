"""Pipeline from raw documents to shuffled training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All stages but the last
preserve the input schema and keep ``n_chars`` in sync with the text, so an extra column is retained even if
an operator outputs a column of the same name. Every stage returns an empty table for empty input, and
processes the full text regardless of its length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.columns import AliasedFrame
from meterlake.llm.decontamination import find_contamination
from meterlake.llm.near_duplicates import drop_near_duplicates
from meterlake.llm.quality import apply_quality_rules
from meterlake.llm.runs import NUM_SHARDS, read_corpus_table, build_standard_mixture
from meterlake.llm.scratch import ScratchSpace, materialize_for_application
from meterlake.llm.sharding import shuffle_into_shards


def _apply_stage(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and return the resulting rows and texts with the schema of ``docs``."""
    aliased = AliasedFrame(docs)
    core_aliases = {name: aliased.alias(name) for name in ("doc_id", "text", "source")}
    transformed = transform(
        aliased.rows.withColumnsRenamed(
            {alias: name for name, alias in core_aliases.items()}
        )
    )
    length_cols = {
        name: F.length(aliased["text"]).cast(dtype)
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return aliased.restore(transformed.withColumnsRenamed(core_aliases), **length_cols)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop boilerplate-heavy, repetitive and short documents, including null or empty ones.

    Duplicate rows count once towards line frequency and are kept or dropped together. Long texts are evaluated in full.
    """
    return _apply_stage(docs, lambda df: apply_quality_rules(df).filter("kept"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and one copy of any duplicate row.

    Null and empty texts never match as near duplicates, so they are kept. Long texts are compared on all shingles.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark in ``sf_dir``.

    Null and empty texts never overlap, long texts are scanned in full, and duplicate rows are kept or dropped together.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _apply_stage(
        docs,
        lambda df: find_contamination(df, benchmark).filter(~F.col("contaminated")),
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including the null source, to its target weight.

    A document may be dropped, reduced to some of its blocks, or emitted twice. Null and empty texts have no words
    to sample, so they are dropped. Any block of a long text may be sampled. Duplicate rows count as separate documents.
    """
    return _apply_stage(docs, lambda df: build_standard_mixture(df).documents())


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a unique ``shard`` and ``slot`` pair, overwriting those columns.

    The text is ignored, so null, empty and very long texts each occupy one slot.
    """
    return shuffle_into_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Each reads the previous stage's Parquet output."""
    docs = read_corpus_table(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with ScratchSpace() as scratch:
        for _, stage in upstream_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize_for_application(final_stage(spark, docs, sf_dir))
