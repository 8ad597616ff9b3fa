"""Test the generic operators against plain Python reference results, on both the small-input and large-input paths."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from meterlake.operators.asof import asof_join
from meterlake.operators.components import connected_components
from meterlake.operators.keyed import first_per_key, last_per_key
from meterlake.operators.ordered import (
    SliceSpec,
    collapse_consecutive_runs,
    with_lookback,
    with_exclusive_running_total,
)
from meterlake.operators.quantiles import Quantile, with_quantiles
from meterlake.operators.sessions import merge_sessions, build_partial_sessions
from meterlake.operators.skew import (
    fits_broadcast,
    detect_heavy_keys,
    join_dimension,
    skew_join,
)
from meterlake.session import setting
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    create_df,
    physical_plan,
    collect_tuples,
)


@pytest.fixture(scope="module")
def series():
    """Return sorted (time, value) pairs per key: a heavy key with clustered times, lighter keys and a null key."""
    rng = random.Random(3)
    result = {}
    for key, size in {
        "heavy": 900,
        "medium": 120,
        "light": 9,
        "single": 1,
        None: 100,
    }.items():
        times = sorted(rng.sample([*range(1000), *range(10**6, 10**9, 10**7)], size))
        values = [rng.choice([None, 0.0, 1.0, 2.5]) for _ in range(size)]
        repeated_values = [
            value for value in values for _ in range(rng.choice([1, 1, 2, 70]))
        ]
        result[key] = list(zip(times, repeated_values))
    return result


@pytest.fixture
def rows(spark, series):
    records = [
        (key, time, value) for key, points in series.items() for time, value in points
    ]
    return create_df(spark, "key string, time long, value double", records).repartition(
        4, "time"
    )


def test_heavy_keys_exceed_half_the_average_partition_size(rows, crowded):
    heavy_keys_df = (
        rows.filter(detect_heavy_keys(rows, ["key"])).select("key").distinct()
    )
    assert set(collect_tuples(heavy_keys_df)) == {("heavy",), ("medium",), (None,)}


def test_small_table_has_no_heavy_keys(rows):
    assert detect_heavy_keys(rows, ["key"]) is None


def test_slices_are_balanced_when_times_are_skewed(rows, crowded):
    tagged_df = (
        SliceSpec.measure(rows, ["key"], F.col("time"))
        .tag(rows)
        .filter("key = 'heavy'")
    )
    assert max(Counter(collect_tuples(tagged_df, "_slice")).values()) < 900 / 16


def test_rows_with_tied_times_are_sliced_by_next_sort_key(spark, crowded):
    points = sorted(
        {(time, float(value)) for value in range(400) for time in (5, 7, value)}
    )
    df = create_df(
        spark,
        "key string, time long, value double",
        [("a", *point) for point in points[::-1]],
    )
    slice_spec = SliceSpec.measure(df, ["key"], F.col("time"), F.col("value"))
    assert (
        max(Counter(collect_tuples(slice_spec.tag(df), "_slice")).values())
        < len(points) / 16
    )
    numbered_df = with_exclusive_running_total(
        df, slice_spec, ["time", "value"], F.lit(1), "place"
    )
    assert sorted(collect_tuples(numbered_df)) == [
        ("a", *point, index) for index, point in enumerate(points)
    ]


def test_exclusive_running_total(rows, series, either_scale):
    result = with_exclusive_running_total(
        rows,
        SliceSpec.measure(rows, ["key"], F.col("time")),
        ["time"],
        F.col("time") % 3,
        "before",
    )
    expected = [
        (
            key,
            time,
            value,
            sum(previous_time % 3 for previous_time, _ in points[:index]),
        )
        for key, points in series.items()
        for index, (time, value) in enumerate(points)
    ]
    assert_same_rows(collect_tuples(result), expected)


@pytest.mark.parametrize(("reach", "direction"), [(1, -1), (5, 1), (80, 1)])
def test_lookback_spans_any_number_of_slices(
    rows, series, either_scale, reach, direction
):
    def build_lookback_columns(window):
        return {"seen": F.sum("time").over(window.rowsBetween(-reach, -1))}

    order = [F.asc("time") if direction > 0 else F.desc("time")]
    result = with_lookback(
        rows,
        SliceSpec.measure(rows, ["key"], F.col("time")),
        order,
        reach,
        build_lookback_columns,
    )
    expected = []
    for key, points in series.items():
        previous_times = []
        for time, value in points[::direction]:
            expected.append(
                (
                    key,
                    time,
                    value,
                    sum(previous_times[-reach:]) if previous_times else None,
                )
            )
            previous_times.append(time)
    assert_same_rows(collect_tuples(result), expected)


@pytest.mark.parametrize("singles", [True, False])
def test_consecutive_runs_are_merged_across_slices(rows, series, either_scale, singles):
    result = collapse_consecutive_runs(
        rows,
        SliceSpec.measure(rows, ["key"], F.col("time")),
        "time",
        ["value"],
        singles,
    )
    runs = [
        (key, value, list(run))
        for key, points in series.items()
        for value, run in groupby(points, lambda p: p[1])
    ]
    expected = [
        (key, value, run[0][0], run[-1][0], len(run))
        for key, value, run in runs
        if singles or len(run) > 1
    ]
    assert_same_rows(collect_tuples(result), expected)


def test_quantiles_are_exact_and_can_be_chained(spark, either_scale):
    rng = random.Random(5)
    groups = {
        size: [rng.choice([-0.0, 0.0, round(rng.gauss(0, 9), 1)]) for _ in range(size)]
        for size in range(1, 31)
    }
    groups |= {
        700: [rng.expovariate(1) for _ in range(400)] + [0.5] * 300,
        None: [1.0, 2.0] * 60,
    }
    df = create_df(
        spark,
        "key int, value double",
        [(key, value) for key, values in groups.items() for value in values],
    )
    result = with_quantiles(
        df,
        ["key"],
        Quantile("high", F.col("value"), Fraction(9, 10)),
        Quantile("gap", F.abs(F.col("value") - F.col("high"))),
    )

    def compute_quantile(values, fraction):
        return sorted(values)[math.ceil(fraction * len(values)) - 1]

    expected = []
    for key, values in groups.items():
        p90 = compute_quantile(values, Fraction(9, 10))
        median_deviation = compute_quantile(
            [abs(value - p90) for value in values], Fraction(1, 2)
        )
        expected += [
            (key, value, p90, median_deviation, len(values)) for value in values
        ]
    assert_same_rows(
        collect_tuples(result, "key", "value", "high", "gap", "group_rows"), expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_dimension_matches_regular_join(spark, rows, either_scale, how):
    dimension_df = create_df(
        spark,
        "key string, label string",
        [("heavy", "h"), ("light", None), (None, "n"), ("absent", "a")],
    )
    assert_same_rows(
        collect_tuples(join_dimension(rows, dimension_df, ["key"], how)),
        collect_tuples(rows.join(dimension_df, "key", how)),
    )


def test_join_dimension_broadcasts_only_when_measured_size_fits_threshold(spark):
    facts_df = spark.range(10).withColumnRenamed("id", "key")
    small_df, large_df = (
        facts_df.withColumn("text", F.repeat(F.lit("x"), size))
        for size in (10, 200_000)
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1MB"):
        assert fits_broadcast(small_df) and not fits_broadcast(large_df)
        assert "BroadcastHashJoin" in physical_plan(
            join_dimension(facts_df, small_df, ["key"])
        )
        assert "BroadcastHashJoin" not in physical_plan(
            join_dimension(facts_df, large_df, ["key"])
        )


def test_join_dimension_distributes_identical_heavy_key_rows_across_partitions(
    spark, crowded
):
    facts_df = spark.range(0, 9000, 1, 8).select(
        F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id")).alias("key")
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = join_dimension(
            facts_df, spark.range(9000).withColumnRenamed("id", "key"), ["key"]
        )
        partition_sizes = Counter(
            collect_tuples(joined_df.select(F.spark_partition_id()))
        )
    assert partition_sizes.total() == 9000 and max(partition_sizes.values()) < 3000


def test_skew_join_matches_regular_join(spark, rows, either_scale):
    left_df = create_df(
        spark,
        "key string, number int",
        [("heavy", 1), ("heavy", 1), ("light", 2), ("absent", 3), (None, 4)],
    )
    assert_same_rows(
        collect_tuples(skew_join(left_df, rows, ["key"], chunk_rows=50)),
        collect_tuples(left_df.join(rows, "key")),
    )


def test_first_and_last_per_key_preserve_entire_selected_row(spark):
    df = create_df(
        spark,
        "key int, rank int, text string",
        [(1, 2, "late"), (1, 1, None), (None, 1, "a"), (None, None, "b")],
    )
    assert set(collect_tuples(first_per_key(df, ["key"], ["rank"]))) == {
        (1, 1, None),
        (None, None, "b"),
    }
    assert set(
        collect_tuples(last_per_key(df, ["key"], ["rank"], F.count("*").alias("n")))
    ) == {(1, 2, "late", 2), (None, 1, "a", 2)}


def test_asof_join_matches_latest_observation_within_tolerance(spark, either_scale):
    observation_times = [
        utc_timestamp(minutes=minute) for minute in (0, 10, 11, 200, 900)
    ]
    event_times = [
        utc_timestamp(minutes=minute, microseconds=offset)
        for minute in range(-10, 1200, 10)
        for offset in (-1, 0, 1)
    ]
    events_df = create_df(
        spark,
        "place string, time timestamp",
        [(place, time) for place in ("a", None) for time in event_times],
    )
    observations_df = create_df(
        spark,
        "place string, seen timestamp",
        [("a", time) for time in observation_times],
    )
    expected = [(None, time, None) for time in event_times] + [
        (
            "a",
            time,
            max(
                (
                    observed_at
                    for observed_at in observation_times
                    if 0 <= (time - observed_at).total_seconds() <= 10_800
                ),
                default=None,
            ),
        )
        for time in event_times
    ]
    assert_same_rows(
        collect_tuples(
            asof_join(events_df, observations_df, ["place"], "time", "seen", 10_800)
        ),
        expected,
    )


def test_sessions_can_be_extended_by_late_events(spark):
    def make_partial_sessions(*minutes):
        events_df = create_df(
            spark,
            "key string, time timestamp",
            [("a", utc_timestamp(minutes=minute)) for minute in minutes],
        )
        return build_partial_sessions(events_df, ["key"], "time", 600)

    initial_df = merge_sessions(make_partial_sessions(0, 10, 30, 41), ["key"], 600)
    assert initial_df.count() == 3
    merged_df = merge_sessions(
        initial_df.union(make_partial_sessions(5, 20)), ["key"], 600
    )
    assert set(collect_tuples(merged_df)) == {
        ("a", utc_timestamp(), utc_timestamp(minutes=30), 5),
        ("a", utc_timestamp(minutes=41), utc_timestamp(minutes=41), 1),
    }


def test_connected_components_handles_chains_stars_and_cycles(spark, either_scale):
    chain = random.Random(9).sample(range(40), 40)
    edges = (
        list(zip(chain, chain[1:]))
        + [(199, leaf) for leaf in range(100, 199)]
        + [(300, 300), (301, 302), (302, 301)]
    )
    expected = (
        {node: 0 for node in range(1, 40)}
        | {node: 100 for node in range(101, 200)}
        | {302: 301}
    )
    assert (
        dict(
            collect_tuples(
                connected_components(create_df(spark, "a int, b int", edges), "a", "b")
            )
        )
        == expected
    )
