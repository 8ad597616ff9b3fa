"""Standard runs of the text operators, each applied to a full table in a data folder."""

from __future__ import annotations

import os
from hashlib import sha256
from itertools import cycle
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.byte_tokenizers import byte_tokenizer
from meterlake.llm.chat import conversation_digests, format_conversations
from meterlake.llm.chat_tokenizers import chat_tokenizer
from meterlake.llm.clustering import assign_clusters, fit_centroids
from meterlake.llm.decontamination import find_contamination
from meterlake.llm.language_model import score_documents, train_language_model
from meterlake.llm.licenses import scan_licenses
from meterlake.llm.line_dedup import dedupe_lines
from meterlake.llm.mixing import Mixture, mix_sources
from meterlake.llm.near_duplicates import near_duplicate_groups
from meterlake.llm.quality import apply_quality_rules
from meterlake.llm.sharding import shuffle_into_shards
from meterlake.llm.substring_dedup import dedupe_substrings
from meterlake.llm.token_alignment import groups_digest, stored_alignments
from meterlake.llm.token_links import count_links, score_alignments
from meterlake.llm.top_k import top_k_by_inner_product
from meterlake.sources.tables import table_path

# Weights are assigned round-robin to the sources in code point order.
SOURCE_WEIGHTS = (3, 1, 2)
NUM_SHARDS = 16
FOLDS, HELD_OUT_FOLD = 7, 2
ALIGNED_VOCABULARIES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
CHAT_VOCABULARY = "byte_bpe_50k.tiktoken"
QUERY_ID_STRIDE = 100


def read_corpus_table(
    spark: SparkSession, data_folder: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of ``documents``, ``benchmark``, ``conversations`` or ``embeddings`` from a data folder."""
    return spark.read.parquet(table_path(data_folder, name))


def load_sql_statement(run_name: str) -> str:
    """Load the DuckDB query, stored next to this module, that defines a run's fixed columns."""
    return Path(__file__).with_name(f"{run_name}.sql").read_text(encoding="utf-8")


def _get_vocabulary_path(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def build_standard_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture 1.5 times the size of the corpus, with at most two epochs per source."""
    return mix_sources(
        docs,
        lambda names: dict(zip(names, cycle(SOURCE_WEIGHTS))),
        total_share=1.5,
        max_epochs=2,
    )


def quality_rules(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after per-source boilerplate removal."""
    evaluated = apply_quality_rules(read_corpus_table(spark, data_folder))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *metric_columns, "base_failed", "kept", "depleted", "removed_chars"
    )


def chat_digests(turns: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Compute digests for each conversation in a table of turns from its token ids and loss mask."""
    tokenizer = chat_tokenizer(_get_vocabulary_path(CHAT_VOCABULARY, tokenizer_folder))
    return conversation_digests(format_conversations(turns, tokenizer), tokenizer)


def source_mix(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mixture."""
    return build_standard_mixture(read_corpus_table(spark, data_folder)).taken()


def ngram_jaccard_join(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.85 on four-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_folder), shingle_words=4, similarity=0.85
    )


def license_scan(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the licenses detected in each document and their locations."""
    return scan_licenses(read_corpus_table(spark, data_folder)).select(
        "doc_id", "licenses", "findings"
    )


def language_model_scores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Score every document with a model trained on six of seven folds. Null ids go into the training set."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    docs = read_corpus_table(spark, data_folder)
    docs = docs.select(
        "doc_id", fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out"), "text"
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    scored = score_documents(docs, model).withColumn(
        "train_tokens", F.lit(model.train_tokens).cast("long")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def substring_dedup(spark: SparkSession, data_folder: str) -> DataFrame:
    """Remove paragraphs and passages that already appear in an earlier document."""
    deduped = dedupe_substrings(read_corpus_table(spark, data_folder))
    return deduped.select(
        "doc_id", "text", "removed_words", "removed_spans", "removed_paragraphs"
    )


def benchmark_contamination(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_folder, name)
        for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def shuffled_shards(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign documents to shards balanced by row count, with each text's size and checksum after the shuffle."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(
        read_corpus_table(spark, data_folder), NUM_SHARDS
    ).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def line_dedup(spark: SparkSession, data_folder: str) -> DataFrame:
    """Remove each document's lines that are within edit distance 2 of an earlier line."""
    return dedupe_lines(read_corpus_table(spark, data_folder)).select(
        "doc_id", "text", "removed_lines", "n_near"
    )


def tokenizer_alignment(
    spark: SparkSession, data_folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score its links by corpus frequency."""
    tokenizer_a, tokenizer_b = (
        byte_tokenizer(_get_vocabulary_path(name, tokenizer_folder))
        for name in ALIGNED_VOCABULARIES
    )
    with stored_alignments(
        read_corpus_table(spark, data_folder).select("doc_id", "text"),
        tokenizer_a,
        tokenizer_b,
    ) as aligned:
        with_digest = aligned.withColumn(
            "groups_sha256", groups_digest(F.col("alignment"))
        )
        scored = score_alignments(with_digest, count_links(aligned))
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def centroid_clusters(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign each embedding to one of eight clusters, with per-cluster and total inertia and a centroid digest."""
    embeddings = read_corpus_table(spark, data_folder, "embeddings")
    clustering = fit_centroids(embeddings, clusters=8, dimensions=64, rounds=10, seed=3)
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids.tolist()
    ]
    return assign_clusters(embeddings, clustering).select(
        "vec_id",
        "cluster",
        "distance",
        F.get(F.lit(clustering.inertias).cast("array<long>"), "cluster").alias(
            "cluster_inertia"
        ),
        F.lit(sum(clustering.inertias)).cast("long").alias("inertia"),
        F.get(F.lit(digests).cast("array<string>"), "cluster").alias("centroid_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the top 10 embeddings by inner product for each embedding whose id is a multiple of 100."""
    embeddings = read_corpus_table(spark, data_folder, "embeddings")
    return top_k_by_inner_product(
        embeddings.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0), embeddings, k=10
    )
