"""Skew-tolerant window operations.

A standard window sorts all rows of a key in one task. These operators split each heavy key into contiguous
range slices that are sorted in parallel, then propagate state across slice boundaries in a second, much
smaller pass. Without heavy keys, the query plan is the same as for a standard window.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterlake.operators.skew import (
    detect_heavy_keys,
    sample_for_skew,
    get_shuffle_partitions,
)

SLICES_PER_TASK = 4
MAX_SLICES = 10_000
_SLICE_COLUMN = "_slice"


@dataclass(frozen=True, eq=False)
class SliceSpec:
    """Range partitioning for heavy keys: ``cuts`` are boundaries on ``along``, a numeric sort expression.

    If a single value of ``along`` has more rows than fit in a slice, ``ties`` defines how to subdivide them.
    """

    keys: Sequence[str]
    along: Column
    heavy: Column | None = None
    cuts: Sequence[float] = ()
    ties: SliceSpec | None = None

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], *order_by: Column
    ) -> SliceSpec:
        """Detect the heavy keys of ``df`` and compute equal-sized slices over the numeric ``order_by`` columns.

        The spec can be reused for any DataFrame derived from ``df`` that preserves the keys and ordering.
        """
        heavy = detect_heavy_keys(df.dropna(subset=list(keys)), keys)
        return (
            cls(keys, order_by[0])
            if heavy is None
            else cls.of(sample_for_skew(df), keys, order_by, heavy)
        )

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column],
        heavy: Column,
    ) -> SliceSpec:
        """Build a spec like :meth:`measure`, using an existing heavy-key predicate."""
        num_slices = min(
            SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_SLICES
        )
        # Adding zero normalizes -0.0 to 0.0; they sort as equal, so they must share a slice.
        sort_value = order_by[0].cast("double") + 0.0
        sort_values_df = df.filter(heavy).select(sort_value.alias("place"))
        quantiles = sort_values_df.approxQuantile(
            "place", [i / num_slices for i in range(1, num_slices)], 0.25 / num_slices
        )
        boundary_counts = Counter(filter(math.isfinite, quantiles))
        tied_values = [
            boundary for boundary, count in boundary_counts.items() if count > 1
        ]
        tie_spec = (
            cls.of(df, keys, order_by[1:], heavy & sort_value.isin(tied_values))
            if tied_values and order_by[1:]
            else None
        )
        return cls(keys, sort_value, heavy, sorted(boundary_counts) or [0.0], tie_spec)

    @property
    def _slice_count(self) -> int:
        return (len(self.cuts) + 1) * (self.ties._slice_count if self.ties else 1)

    def tag(self, df: DataFrame) -> DataFrame:
        """Add a slice ID column if there are heavy keys. Each non-heavy key maps to a single slice."""
        if self.heavy is None:
            return df
        subsliced_df = (
            self.ties.tag(df) if self.ties else df.withColumn(_SLICE_COLUMN, F.lit(0))
        )
        # Unsliced rows go in the last bucket, so rows tied on a slice's lower boundary sort first within it.
        bucket_input_df = subsliced_df.withColumn(
            "_place", F.coalesce(F.when(self.heavy, self.along), F.lit(math.inf))
        )
        splits = [-math.inf, *self.cuts, math.inf]
        bucketizer = Bucketizer(
            splits=splits, inputCol="_place", outputCol="_bucket", handleInvalid="keep"
        )
        slice_id = F.col("_bucket").cast("long") * (
            self.ties._slice_count if self.ties else 1
        ) + F.col(_SLICE_COLUMN)
        return (
            bucketizer.transform(bucket_input_df)
            .withColumn(_SLICE_COLUMN, slice_id)
            .drop("_place", "_bucket")
        )

    def window(self, *order_by: Column | str) -> WindowSpec:
        """Return a window partitioned by key and slice, for use on the output of :meth:`tag`."""
        partition_cols = (
            self.keys if self.heavy is None else [*self.keys, _SLICE_COLUMN]
        )
        return Window.partitionBy(*partition_cols).orderBy(*order_by)


def with_exclusive_running_total(
    df: DataFrame,
    slice_spec: SliceSpec,
    order_by: Sequence[str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` over a key's preceding rows. Weight 1 gives a 0-based row number."""

    def sum_preceding(value: Column, window: WindowSpec) -> Column:
        return F.coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    tagged_df = slice_spec.tag(df)
    per_slice_df = tagged_df.withColumn(
        output_col, sum_preceding(weight, slice_spec.window(*order_by))
    )
    if slice_spec.heavy is None:
        return per_slice_df
    slice_keys = [*slice_spec.keys, _SLICE_COLUMN]
    totals_df = (
        tagged_df.filter(slice_spec.heavy)
        .groupBy(*slice_keys)
        .agg(F.sum(weight).alias("_total"))
    )
    slice_offset = sum_preceding(
        F.col("_total"), Window.partitionBy(*slice_spec.keys).orderBy(_SLICE_COLUMN)
    )
    return (
        per_slice_df.join(
            totals_df.select(*slice_keys, slice_offset.alias("_offset")),
            slice_keys,
            "left",
        )
        .withColumn(output_col, F.col(output_col) + F.coalesce("_offset", F.lit(0)))
        .select(*df.columns, output_col)
    )


def with_lookback(
    df: DataFrame,
    slice_spec: SliceSpec,
    order_by: Sequence[Column | str],
    max_lag: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that look back at most ``max_lag`` rows. Use a descending order to look ahead.

    Only the first ``max_lag`` rows of a slice can have an incomplete frame, and the rows they need are among the
    last ``max_lag`` rows of earlier slices. Only these boundary rows are regrouped by key and recomputed.
    """
    window = slice_spec.window(*order_by)
    per_slice_df = slice_spec.tag(df).withColumns(dict(build_columns(window)))
    if slice_spec.heavy is None:
        return per_slice_df
    per_slice_df = per_slice_df.withColumns(
        {
            "_head": F.row_number().over(window) <= max_lag,
            "_tail": F.lead(_SLICE_COLUMN, max_lag).over(window).isNull(),
        }
    )
    boundary_df = per_slice_df.filter(slice_spec.heavy).filter(
        F.col("_head") | F.col("_tail")
    )
    recomputed_df = boundary_df.withColumns(
        dict(build_columns(Window.partitionBy(*slice_spec.keys).orderBy(*order_by)))
    ).filter("_head")
    return (
        per_slice_df.filter(~(slice_spec.heavy & F.col("_head")))
        .unionByName(recomputed_df)
        .drop(_SLICE_COLUMN, "_head", "_tail")
    )


def collapse_consecutive_runs(
    df: DataFrame,
    slice_spec: SliceSpec,
    time_col: str,
    state_cols: Sequence[str],
    singles: bool = True,
) -> DataFrame:
    """Collapse each maximal run of consecutive rows with equal ``state_cols`` into one row (gaps and islands).

    ``time_col`` must be unique within a key, and state comparison is null-safe. The result contains the keys,
    the state columns, ``run_start``, ``run_end`` and ``run_rows``. With ``singles=False``, single-row runs are
    dropped, which avoids most of the work when the state changes frequently.
    """
    window = slice_spec.window(time_col)
    state = F.struct(*state_cols)
    prev_state = F.lag(state).over(window)
    next_state = F.lead(state).over(window)
    flagged_df = slice_spec.tag(df).withColumns(
        {
            "_row": F.row_number().over(window).cast("long"),
            "_starts": ~state.eqNullSafe(prev_state),
            "_ends": ~state.eqNullSafe(next_state),
            "_closes_slice": next_state.isNull(),
        }
    )
    current_row = F.struct(time_col, "_row", "_closes_slice")
    is_slice_start = F.col("_row") == 1
    if not singles:
        flagged_df = flagged_df.filter(
            ~(F.col("_starts") & F.col("_ends"))
            | is_slice_start
            | F.col("_closes_slice")
        )
    run_filter = F.lit(singles) | (F.col("run_rows") > 1)
    per_slice_df = (
        flagged_df.filter(F.col("_starts") | F.col("_ends"))
        .withColumn(
            "_end",
            F.when(F.col("_ends"), current_row).otherwise(
                F.lead(current_row).over(window)
            ),
        )
        .filter("_starts")
        .withColumns(
            {
                "run_start": F.col(time_col),
                "run_end": F.col("_end")[time_col],
                "run_rows": F.col("_end._row") - F.col("_row") + 1,
            }
        )
    )
    output_cols = [*slice_spec.keys, *state_cols, "run_start", "run_end", "run_rows"]
    if slice_spec.heavy is None:
        return per_slice_df.select(*output_cols).filter(run_filter)

    is_boundary_run = slice_spec.heavy & (is_slice_start | F.col("_end._closes_slice"))
    key_window = Window.partitionBy(*slice_spec.keys).orderBy("run_start")
    is_continuation = is_slice_start & state.eqNullSafe(F.lag(state).over(key_window))
    merged_df = (
        per_slice_df.filter(is_boundary_run)
        .withColumn("_run", F.count_if(~is_continuation).over(key_window))
        .groupBy(*slice_spec.keys, "_run", *state_cols)
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("run_rows").alias("run_rows"),
        )
    )
    return (
        per_slice_df.filter(~is_boundary_run)
        .select(*output_cols)
        .unionByName(merged_df.select(*output_cols))
        .filter(run_filter)
    )
