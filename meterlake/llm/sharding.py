"""Uniform random shuffle into exactly sized shards, using a single exchange of the rows.

Follows Gustedt, "Randomized Permutations in a Coarse Grained Parallel Environment" (2003). In a uniform
permutation, the row counts sent from each partition to each target follow a hypergeometric distribution. That
communication matrix is sampled first; each partition then permutes its rows and sends the sampled counts, and each
target permutes the rows it receives. Targets are *cells*, contiguous slot ranges within a shard, so that no task
has to hold a whole shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.batches import counts_to_offsets, broadcast_by_value, struct_array
from meterlake.llm.columns import AliasedFrame
from meterlake.llm.hashing import permute
from meterlake.llm.scratch import materialize_for_application
from meterlake.sinks.parquet import write_new_table

CELL_ROWS = 64
MAX_CELLS = 1 << 18
# ``monotonically_increasing_id`` stores a row's rank within its partition in these low bits, and the partition id above.
_RANK_BITS = 33
# A task processes its partitions sequentially, so only the most recent matrix rows need to be cached.
_KEPT_ROWS = 4


def draw_hypergeometric(
    category_sizes: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw exact multivariate hypergeometric counts per category, for a population of any size.

    NumPy's sampler is limited to a billion items. Bernoulli sampling gets close to ``sample_size``, and adding or
    removing a few uniformly chosen items to make up the difference keeps all subsets equally likely.
    """
    counts = rng.binomial(category_sizes, sample_size / max(1, category_sizes.sum()))
    shortfall = sample_size - counts.sum()
    pool_ends = np.cumsum(category_sizes - counts if shortfall > 0 else counts)
    indices = rng.choice(pool_ends[-1], abs(shortfall), replace=False, shuffle=False)
    return counts + np.sign(shortfall) * np.bincount(
        np.searchsorted(pool_ends, indices, "right"), minlength=len(category_sizes)
    )


def _split_evenly(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (np.arange(num_parts) < total % num_parts)


class CommunicationMatrix(NamedTuple):
    """Row counts sent from each partition to each cell. Stores only the marginals; any task can sample any row."""

    partition_sizes: np.ndarray
    cell_sizes: np.ndarray
    seed: int

    def row(self, partition: int) -> np.ndarray:
        """Return a partition's per-cell counts by bisecting the partitions, sampling the first half's share each time."""
        low = 0
        high = len(self.partition_sizes)
        counts = self.cell_sizes
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            first_half = draw_hypergeometric(
                counts, self.partition_sizes[low:middle].sum(), rng
            )
            low, high, counts = (
                (low, middle, first_half)
                if partition < middle
                else (middle, high, counts - first_half)
            )
        return counts


class CellAssigner:
    """Assigns a task's rows to cells. Each partition's matrix row is sampled once and cached across its batches."""

    def __init__(self, matrix: CommunicationMatrix) -> None:
        self._matrix = matrix
        self._cell_ends = lru_cache(_KEPT_ROWS)(
            lambda partition: np.cumsum(matrix.row(partition))
        )

    def cells(self, row_ids: np.ndarray) -> np.ndarray:
        """Return each row's cell by looking up its permuted rank in its partition's cumulative cell counts."""
        partitions = row_ids >> _RANK_BITS
        ranks = row_ids & ((1 << _RANK_BITS) - 1)
        cells = np.empty(len(row_ids), np.int64)
        for partition in np.unique(partitions).tolist():
            mask = partitions == partition
            permuted_ranks = permute(
                ranks[mask],
                self._matrix.partition_sizes[partition],
                self._matrix.seed,
                partition,
            )
            cells[mask] = np.searchsorted(
                self._cell_ends(partition), permuted_ranks, "right"
            )
        return cells


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign every row a zero-based ``shard`` and a contiguous zero-based ``slot``, in uniformly random order.

    Shard sizes differ by at most one row, with the extra rows in the lower-numbered shards. Column values are never
    inspected, so nulls, long texts and duplicates need no special handling, and identical rows cannot cause skew.
    The input is materialized once, so each row's position in its partition is stable even after executor loss. The
    same seed gives the same order as long as the input partitioning is the same. Empty input gives empty output,
    and output columns overwrite input columns of the same name.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    aliased = AliasedFrame(df)
    materialized = materialize_for_application(
        aliased.rows.withColumn("origin", F.monotonically_increasing_id())
    )
    # Safe to collect: one count per input partition is less than Spark's own partition metadata.
    sizes = (
        materialized.groupBy(F.shiftright("origin", _RANK_BITS).alias("partition"))
        .count()
        .toArrow()
    )
    partition_sizes = np.bincount(
        sizes["partition"].to_numpy(), sizes["count"].to_numpy()
    ).astype(np.int64)
    total_rows = int(partition_sizes.sum())
    cells_per_shard = max(1, min(total_rows // CELL_ROWS, MAX_CELLS) // num_shards)
    cell_sizes = [
        _split_evenly(size, cells_per_shard)
        for size in _split_evenly(total_rows, num_shards)
    ]
    first_slots = np.concatenate(
        [counts_to_offsets(shard_cell_sizes)[:-1] for shard_cell_sizes in cell_sizes]
    )
    matrix = CommunicationMatrix(partition_sizes, np.concatenate(cell_sizes), seed)
    broadcast_plan = broadcast_by_value(df.sparkSession, (matrix, first_slots))

    def assign_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matrix, first_slots = broadcast_plan.value
        assigner = CellAssigner(matrix)
        for row_ids in batches:
            cells = assigner.cells(row_ids.to_numpy())
            yield struct_array(
                shard=pa.array(cells // cells_per_shard, pa.int32()),
                first_slot=first_slots[cells],
            )

    assigned = materialized.withColumn(
        "cell", F.arrow_udf(assign_cells, "shard int, first_slot long")("origin")
    )
    cell_window = Window.partitionBy("cell").orderBy(
        F.xxhash64(F.lit(seed), "origin"), "origin"
    )
    slot = F.col("cell.first_slot") + F.row_number().over(cell_window) - 1
    return aliased.restore(assigned, shard=F.col("cell.shard"), slot=slot)


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the result of :func:`shuffle_into_shards` as a new Parquet table partitioned by shard.

    No further shuffle is needed: each file contains whole cells sorted by slot.
    """
    write_new_table(sharded.sortWithinPartitions("shard", "slot"), folder, ["shard"])
