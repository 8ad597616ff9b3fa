"""Exact top-k search by inner product. Candidates are searched within their partitions and never shuffled.

Queries are broadcast in chunks of bounded size. Each task builds sorted lists of its candidates one batch at a time,
runs the threshold algorithm over them, and emits only its local top ``k`` for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.batches import broadcast_by_value
from meterlake.llm.columns import AliasedFrame
from meterlake.llm.scratch import ScratchSpace
from meterlake.llm.threshold_search import TopKRankings, SortedLists
from meterlake.llm.vectors import SCALE, as_matrix, is_valid_vector, quantise
from meterlake.operators.skew import get_shuffle_partitions
from meterlake.storage import literal_glob, create_scratch_folder

# Per-task memory budget for one chunk of queries and their running top k. Does not affect results.
PART_BYTES = 32 << 20
_QUERY_BATCH_SIZE = 256
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"


def _prepare_vectors(df: DataFrame, scale: int) -> DataFrame:
    aliased = AliasedFrame(df)
    vec_id = aliased["vec_id"].cast("long")
    embedding = aliased["embedding"]
    valid_rows = aliased.rows.filter(vec_id.isNotNull() & is_valid_vector(embedding))
    return valid_rows.select(
        vec_id.alias("vec_id"), quantise(embedding, scale).alias("vector")
    )


def _search_query_chunk(
    chunk: pa.Table,
    candidates: DataFrame,
    dim: int,
    k: int,
    skip_own_id: bool,
    output_path: str,
) -> None:
    spark = candidates.sparkSession
    query_broadcast = broadcast_by_value(
        spark,
        (chunk["vec_id"].to_numpy(), as_matrix(chunk["vector"].combine_chunks(), dim)),
    )

    def search_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        query_ids, queries = query_broadcast.value
        query_slices = [
            slice(start, start + _QUERY_BATCH_SIZE)
            for start in range(0, len(queries), _QUERY_BATCH_SIZE)
        ]
        rankings = [
            TopKRankings(
                queries[query_slice], k, query_ids[query_slice] if skip_own_id else None
            )
            for query_slice in query_slices
        ]
        for batch in batches:
            lists = SortedLists(
                batch["vec_id"].to_numpy(), as_matrix(batch["vector"], dim)
            )
            for ranking in rankings:
                ranking.search(lists)
        for query_slice, ranking in zip(query_slices, rankings):
            indices, ids, scores = ranking.found()
            indices = query_slice.start + indices.astype(np.int32)
            yield pa.record_batch(
                {
                    "query": indices,
                    "query_id": query_ids[indices],
                    "vec_id": ids,
                    "score": scores,
                }
            )

    local_top_k = candidates.mapInArrow(
        search_candidates, "query int, query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    local_top_k.withColumn("rank", rank).filter(F.col("rank") <= k).drop(
        "query"
    ).write.mode("append").parquet(output_path)
    query_broadcast.destroy()


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: int = SCALE,
    skip_own_id: bool = True,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return up to ``k`` best candidates for each query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. A score is the inner product
    of two embeddings whose components were multiplied by ``scale`` and floored, with the shorter one zero-padded.
    Ranks start at 1, and ties are broken by the smaller id. With ``skip_own_id``, a query never matches its own id.

    Rows with a null id or embedding, or with a null or non-finite component, are dropped. Identical queries are
    deduplicated, queries that share only their id are searched separately, and duplicate candidates are each listed.
    The result is empty if either input is empty.
    """
    if min(k, scale, part_bytes) < 1:
        raise ValueError("k, scale and part_bytes must be positive")
    spark = queries.sparkSession
    output_path = create_scratch_folder(spark, "top_k")
    with ScratchSpace() as scratch:
        query_vectors = scratch.table(_prepare_vectors(queries, scale).distinct())
        candidate_vectors = scratch.table(_prepare_vectors(candidates, scale))
        dim = (
            query_vectors.union(candidate_vectors)
            .agg(F.max(F.size("vector")))
            .first()[0]
            or 1
        )
        n_chunks = -(-query_vectors.count() * 8 * (1 + dim + 2 * k) // part_bytes)
        for chunk_index in range(n_chunks):
            chunk = query_vectors.filter(
                F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_chunks)) == chunk_index
            ).toArrow()
            if len(chunk):
                _search_query_chunk(
                    chunk,
                    candidate_vectors.coalesce(get_shuffle_partitions(spark)),
                    dim,
                    k,
                    skip_own_id,
                    output_path,
                )
    return spark.read.schema(_RESULT_SCHEMA).parquet(literal_glob(output_path))
