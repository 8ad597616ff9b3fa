"""Model tests against brute-force references, held-out data and synthetic series with known ground truth."""

import random
import statistics
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.jobs.report import write_and_count
from meterlake.models.baseline import ClippingRule, clipped_meter_baseline
from meterlake.models.end_uses import disaggregate_end_uses
from meterlake.models.forecast import forecast_daily_consumption
from meterlake.models.level_shifts import consumption_level_shifts
from meterlake.models.load_shapes import cluster_load_shapes
from meterlake.models.sensor_types import classify_sensor_type
from meterlake.models.unusual_days import score_unusual_days
from meterlake.plans.models import runs
from meterlake.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    create_df,
    make_meter,
    make_reading,
    collect_dicts,
    make_register_rows,
    read_sample_rows,
    query_duckdb,
    collect_tuples,
)


def _reference_clipped_stats(values, max_passes):
    retained, passes = np.array(values), 0
    while len(retained) > 1 and passes < max_passes:
        inliers = retained[
            np.abs(retained - retained.mean()) <= 3 * retained.std(ddof=1) + 1e-6
        ]
        if len(inliers) == len(retained):
            break
        retained, passes = inliers, passes + 1
    return (
        passes,
        len(retained),
        len(values) - len(retained),
        float(retained.mean()),
        float(retained.min()),
        float(retained.max()),
    )


@pytest.mark.parametrize(
    ("values_per_task", "most_passes"), [(100_000, 10), (300, 10), (0, 2)]
)
def test_clipping_matches_brute_force_on_both_code_paths(
    spark, sample, values_per_task, most_passes
):
    edge_cases = {
        "one": [5],
        "flat": [1e8 + 0.1] * 30 + [1e8 + 9],
        "ladder": [0] * 50 + [10**power for power in range(14)],
    }
    edge_cases_df = create_df(
        spark,
        "readings",
        [
            make_reading(meter_id, utc_timestamp(), value)
            for meter_id, values in edge_cases.items()
            for value in values
        ],
    )
    readings_df = read_table(spark, sample, "readings").union(edge_cases_df)
    values = defaultdict(list)
    for meter_id, value in collect_tuples(
        readings_df.select("meter_id", "consumption")
    ):
        values[meter_id].append(value)
    result = clipped_meter_baseline(
        readings_df, ClippingRule(most_passes=most_passes), values_per_task
    )
    assert_same_rows(
        collect_tuples(result),
        [
            (meter_id, *_reference_clipped_stats(meter_values, most_passes))
            for meter_id, meter_values in values.items()
        ],
    )


def _reference_segments(days, means):
    def cost(values):
        return float(np.var(values)) * len(values)

    candidates = [
        (cost(means[:split]) + cost(means[split:]), split)
        for split in range(7, len(means) - 6)
    ]
    if candidates:
        min_cost, split = min(candidates)
        if cost(means) - min_cost > max(0.3 * cost(means), 1e-9):
            return _reference_segments(
                days[:split], means[:split]
            ) + _reference_segments(days[split:], means[split:])
    return [(days[0], days[-1], len(days), statistics.fmean(means))]


def test_level_shifts_match_brute_force(spark, sample):
    values = defaultdict(lambda: defaultdict(list))
    for row in read_sample_rows(sample, "readings"):
        values[row["meter_id"]][row["datetime"].date()].append(row["consumption"])
    expected = [
        (meter_id, *segment)
        for meter_id, days in values.items()
        for segment in _reference_segments(
            sorted(days), [statistics.fmean(days[day]) for day in sorted(days)]
        )
    ]
    assert_same_rows(
        collect_tuples(runs.consumption_level_shifts(spark, sample)), expected
    )


def test_level_shifts_pick_earliest_tied_split_and_do_not_split_flat_or_short_series(
    spark,
):
    series = {
        "tied": [0.1] * 7 + [0.2] + [0.3] * 7,
        "flat": [0.1] * 40,
        "short": [1] * 6 + [9] * 7,
    }
    rows = [
        make_reading(meter_id, utc_timestamp(days=2 * day), value)
        for meter_id, values in series.items()
        for day, value in enumerate(values)
    ]
    result = consumption_level_shifts(create_df(spark, "readings", rows)).orderBy(
        "meter_id", "first_day"
    )
    assert collect_tuples(result, "meter_id", "day_count") == [
        ("flat", 40),
        ("short", 13),
        ("tied", 7),
        ("tied", 8),
    ]


def test_forecast_beats_mean_baseline_on_held_out_week(spark, sample):
    rows = collect_dicts(runs.forecast_daily_consumption(spark, sample))
    expected = query_duckdb(
        sample,
        """
        WITH days AS (SELECT meter_id, timezone('UTC', datetime)::DATE AS day, sum(consumption) AS total
                      FROM readings GROUP BY ALL)
        SELECT meter_id, day, mean, total
        FROM (SELECT meter_id, avg(total) AS mean, DATE '2017-05-25' + unnest(range(7))::INTEGER AS day
              FROM days WHERE days.day < '2017-05-25' GROUP BY meter_id
              HAVING count(*) >= 14 AND max(days.day) >= '2017-05-18' AND avg(total) > 0)
        LEFT JOIN days USING (meter_id, day)
        """,
    )
    assert_same_rows(
        [tuple(row.values())[:4] for row in rows], collect_tuples(expected)
    )
    assert all(0 <= row["forecast"] < float("inf") for row in rows)

    def scaled_error(column):
        return sum(
            abs(row[column] - row["actual"]) / row["history_mean"]
            for row in rows
            if row["actual"] is not None
        )

    assert scaled_error("forecast") <= 0.75 * scaled_error("history_mean")
    # The bound must not depend on a few spikes, so check it again with actuals clipped to ten times the mean.
    for row in rows:
        row["actual"] = row["actual"] and min(
            max(row["actual"], 0), 10 * row["history_mean"]
        )
    assert scaled_error("forecast") <= 0.75 * scaled_error("history_mean")


def test_forecast_learns_weekly_closures_without_data_leakage(spark):
    weekly_pattern = [4, 4, 0, 4, 4, 8, 8]
    history = [
        make_reading(
            "shop",
            utc_timestamp(days=day),
            500 if day == 15 else weekly_pattern[day % 7],
        )
        for day in range(28)
    ]
    future = [make_reading("shop", utc_timestamp(days=28), 1e6)]
    forecast_df = forecast_daily_consumption(
        create_df(spark, "readings", history + future), date(2017, 5, 29)
    )
    assert [
        row["forecast"] for row in collect_dicts(forecast_df.orderBy("day"))
    ] == pytest.approx(weekly_pattern)


def test_forecast_is_robust_to_sampling_interval_change(spark):
    rows = [make_reading("a", utc_timestamp(hours=hour)) for hour in range(18 * 24)]
    rows += [
        make_reading("a", utc_timestamp(days=18, minutes=15 * quarter), 0.25)
        for quarter in range(10 * 96)
    ]
    forecast_df = forecast_daily_consumption(
        create_df(spark, "readings", rows + rows[-96:]), date(2017, 5, 29)
    )
    assert [row["forecast"] for row in collect_dicts(forecast_df)] == pytest.approx(
        [24] * 7
    )


def test_load_shapes_form_tight_clusters(spark, sample):
    rows = collect_dicts(runs.cluster_load_shapes(spark, sample).orderBy("meter_id"))
    expected = query_duckdb(
        sample,
        """
        SELECT list(mean ORDER BY hour) AS means
        FROM (SELECT meter_id, hour(timezone('Europe/Brussels', datetime)) AS hour, avg(consumption) AS mean
              FROM readings GROUP BY ALL)
        GROUP BY meter_id HAVING count(*) = 24 AND sum(mean) > 0 ORDER BY meter_id
        """,
    )
    means = np.array(expected["means"].to_pylist())
    shapes = np.array([row["shape"] for row in rows])
    clusters = np.array([row["cluster"] for row in rows])
    assert shapes == pytest.approx(means / means.sum(axis=1, keepdims=True)) and set(
        clusters
    ) <= set(range(6))

    distances = {
        cluster: np.linalg.norm(
            shapes - shapes[clusters == cluster].mean(axis=0), axis=1
        )
        for cluster in set(clusters)
    }
    assigned_distances = np.array(
        [distances[cluster][index] for index, cluster in enumerate(clusters)]
    )
    assert [row["distance"] for row in rows] == pytest.approx(assigned_distances)
    assert (assigned_distances**2).sum() <= 0.45 * (
        (shapes - shapes.mean(axis=0)) ** 2
    ).sum()
    assert (
        assigned_distances <= np.min(list(distances.values()), axis=0)
    ).mean() >= 0.95


def test_fewer_shapes_than_clusters(spark):
    rows = [
        make_reading(meter_id, utc_timestamp(hours=hour), consumption)
        for meter_id, consumption in {"a": 1, "b": 5, "idle": 0}.items()
        for hour in range(24)
    ]
    result = cluster_load_shapes(
        create_df(spark, "readings", [*rows, make_reading("rare", utc_timestamp())])
    )
    assert dict(collect_tuples(result, "meter_id", "distance")) == pytest.approx(
        {"a": 0, "b": 0}
    )


def test_three_shapes_form_three_clusters_despite_outlier(spark):
    def get_consumption(meter_id, hour):
        return {
            "flat": 1,
            "tilted": 1 + hour / 1000,
            "wild": 1 + 10_000 * (-1) ** hour,
        }[meter_id]

    rows = [
        make_reading(
            meter_id, utc_timestamp(hours=hour), get_consumption(meter_id, hour)
        )
        for meter_id in ("flat", "tilted", "wild")
        for hour in range(24)
    ]
    assert sorted(
        collect_tuples(
            cluster_load_shapes(create_df(spark, "readings", rows)), "cluster"
        )
    ) == [(0,), (1,), (2,)]


def test_classifies_unknown_meter_with_two_classes_after_job_ran_in_session(spark):
    write_and_count(spark.range(1), lambda df: df.collect())
    labels = {
        f"{label} {number}": label
        for label in ("heat", "drinking water")
        for number in range(6)
    }
    rows = [
        make_reading(
            meter_id, utc_timestamp(hours=hour), "heat" in meter_id or hour == 7
        )
        for meter_id in [*labels, "new"]
        for hour in range(9)
    ]
    meters_df = create_df(
        spark,
        "meters",
        make_register_rows(
            *(
                make_meter(meter_id, sensor_type=label)
                for meter_id, label in labels.items()
            )
        ),
    )
    result = classify_sensor_type(
        create_df(spark, "readings", rows), meters_df, least_rows=1, folds=3
    )
    assert dict(collect_tuples(result, "meter_id", "predicted_type")) == labels | {
        "new": "drinking water"
    }


def test_predicts_sensor_types_without_label_leakage(spark, sample):
    readings_df, meters_df = (
        read_table(spark, sample, name) for name in ("readings", "meters")
    )
    rows = collect_dicts(classify_sensor_type(readings_df, meters_df))
    eligible_meters = query_duckdb(
        sample, "SELECT meter_id FROM readings GROUP BY ALL HAVING count(*) >= 200"
    )
    labelled = [row for row in rows if row["registered_type"]]
    assert sorted(row["meter_id"] for row in rows) == sorted(
        eligible_meters["meter_id"].to_pylist()
    )
    assert {row["predicted_type"] for row in rows} <= {
        row["registered_type"] for row in labelled
    }
    assert all(0 <= row["confidence"] <= 1 for row in rows)
    assert (
        statistics.fmean(
            row["predicted_type"] == row["registered_type"] for row in labelled
        )
        >= 0.8
    )

    is_target_meter = F.col("meter_id") == labelled[0]["meter_id"]
    relabelled_df = meters_df.withColumn(
        "sensor_type", F.when(is_target_meter, "steam").otherwise(F.col("sensor_type"))
    )
    (new_prediction,) = collect_dicts(
        classify_sensor_type(readings_df, relabelled_df).filter(is_target_meter)
    )
    assert new_prediction == labelled[0] | {
        "registered_type": "steam",
        "confidence": pytest.approx(labelled[0]["confidence"]),
    }


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ({}, {"a": None, "b": None}),
        ({"a": "heat"}, {"a": None, "b": "heat"}),
        ({"b": "heat"}, {"a": "heat", "b": None}),
        ({"a": "heat", "b": "steam"}, {"a": "steam", "b": "heat"}),
    ],
)
def test_sensor_types_with_few_or_no_labels(spark, labels, expected):
    readings_df = create_df(
        spark,
        "readings",
        [make_reading("a", utc_timestamp(), 0), make_reading("b", utc_timestamp(), -1)],
    )
    meters_df = create_df(
        spark,
        "meters",
        make_register_rows(
            *(
                make_meter(meter_id, sensor_type=label)
                for meter_id, label in labels.items()
            )
        ),
    )
    assert (
        dict(
            collect_tuples(
                classify_sensor_type(readings_df, meters_df, least_rows=1),
                "meter_id",
                "predicted_type",
            )
        )
        == expected
    )


def test_sample_end_uses_sum_to_total(spark, sample):
    daily_rows = collect_dicts(runs.disaggregate_end_uses(spark, sample))
    for row in daily_rows:
        components = [row["heating"], row["hot_water"], row["cooking"]]
        assert min(components) >= 0 and sum(components) + row[
            "base_load"
        ] == pytest.approx(row["total"], abs=1e-6)
    assert not any(
        row["heating"] or row["cooking"]
        for row in daily_rows
        if row["sensor_type"] == "drinking water"
    )
    heat_rows = [row for row in daily_rows if row["sensor_type"] == "heat"]
    assert sum(row["heating"] for row in heat_rows) > 0.3 * sum(
        row["total"] for row in heat_rows
    )


def test_flags_few_sample_days_for_inspection(spark, sample):
    daily_rows = collect_dicts(runs.score_unusual_days(spark, sample))
    site_days = query_duckdb(
        sample,
        """
        SELECT DISTINCT site, timezone('Europe/Brussels', datetime)::DATE FROM readings
        JOIN (SELECT meter_id, first(record_number ORDER BY line_no) AS site FROM meters GROUP BY ALL) USING (meter_id)
        WHERE site IS NOT NULL
        """,
    )
    assert sorted((row["record_number"], row["day"]) for row in daily_rows) == sorted(
        collect_tuples(site_days)
    )
    assert 0 < statistics.fmean(row["inspect"] for row in daily_rows) < 0.15
    assert 0.3 < statistics.median(row["score"] for row in daily_rows) < 1.5
