"""Classify a meter's sensor type from its readings alone.

Water usage is bursty and stops at night, electricity has a continuous base load, and gas and heat decline through
spring. A random forest is trained on such features from the registered meters.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.analytics.quality import MIN_PLAUSIBLE_TIME
from meterlake.functions.times import LOCAL_ZONE, date_of, hour_of, is_weekend
from meterlake.ingest.register import get_register_entries
from meterlake.operators.skew import join_dimension
from meterlake.session import run_concurrently
from meterlake.storage import materialize

_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.9, 0.98)
_HOURS_PER_PART = 3


def extract_meter_features(
    readings: DataFrame, least_rows: int, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Build a feature array, ``traits``, for each meter with at least ``least_rows`` readings.

    Uses two pre-aggregated passes. The first computes each meter's quantiles. The second normalizes its readings by
    the highest quantile, capped at 1, so that neither units nor spikes distort its daily and seasonal profile.
    """
    value = F.col("consumption")
    level = F.col("level")
    day = date_of(F.col("datetime"), zone)
    quantiles = [F.col("quantiles")[i] for i in range(len(_QUANTILES))]
    meter_quantiles = materialize(
        readings.groupBy("meter_id")
        .agg(
            F.count("*").alias("rows"),
            F.percentile_approx(value, list(_QUANTILES), 200).alias("quantiles"),
        )
        .filter(F.col("rows") >= least_rows)
    )
    normalized = join_dimension(
        readings,
        meter_quantiles.select("meter_id", quantiles[-1].alias("high")),
        ["meter_id"],
    ).select(
        "meter_id",
        "consumption",
        F.least(F.greatest(F.try_divide(value, "high"), F.lit(0.0)), F.lit(1.0)).alias(
            "level"
        ),
        day.alias("day"),
        F.floor(hour_of(F.col("datetime"), zone) / _HOURS_PER_PART).alias("part"),
    )
    stats = [
        F.stddev_pop(level),
        F.regr_slope(
            level, F.when(F.col("day") >= MIN_PLAUSIBLE_TIME.date(), F.unix_date("day"))
        ),
        F.avg(F.when(is_weekend(F.col("day")), level)),
        *(
            F.avg(F.when(F.col("part") == day_part, level))
            for day_part in range(24 // _HOURS_PER_PART)
        ),
    ]
    relative_stats = (F.try_divide(stat, F.avg(level)) for stat in stats)
    shape_features = F.array(
        F.avg(level), F.avg((value == 0).cast("int")), *relative_stats
    )
    quantile_features = F.array(
        F.log(quantiles[-1]), *(F.try_divide(q, quantiles[-1]) for q in quantiles[:-1])
    )
    features = F.transform(
        F.concat("shape", quantile_features),
        lambda feature: F.coalesce(feature, F.lit(0.0)),
    )
    shapes = normalized.groupBy("meter_id").agg(shape_features.alias("shape"))
    return shapes.join(meter_quantiles, "meter_id").select(
        "meter_id", features.alias("traits")
    )


def _train_and_predict(
    train_df: DataFrame, test_df: DataFrame, num_trees: int, seed: int
) -> DataFrame:
    """Train a random forest on ``train_df`` and classify ``test_df``; predictions are null without training data."""
    # "keep" adds an extra class. Without it, two labels give a binary model, which Spark cannot always serialize.
    indexer = StringIndexer(
        inputCol="registered_type",
        outputCol="label",
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    ).fit(train_df)
    labels = list(indexer.labelsArray[0])
    if len(labels) < 2:
        predicted, confidence = (
            (F.lit(labels[0]), F.lit(1.0)) if labels else (F.lit(None), F.lit(None))
        )
    else:
        model = RandomForestClassifier(numTrees=num_trees, maxDepth=8, seed=seed).fit(
            indexer.transform(train_df)
        )
        test_df = model.transform(test_df)
        predicted = F.get(F.lit(labels), F.col("prediction").cast("int"))
        confidence = F.least(
            F.array_max(vector_to_array(F.col("probability"))), F.lit(1.0)
        )
    return test_df.select(
        "meter_id",
        "registered_type",
        predicted.cast("string").alias("predicted_type"),
        confidence.cast("double").alias("confidence"),
    )


def classify_sensor_type(
    readings: DataFrame,
    meters: DataFrame,
    least_rows: int = 200,
    folds: int = 5,
    num_trees: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Return the registered and predicted sensor type of every meter with at least ``least_rows`` readings.

    Labelled meters are split into equal-sized ``folds`` and predicted out of fold, so an incorrect label in the
    register cannot leak into its own prediction. Unlabelled meters form one additional fold.
    """
    labels = get_register_entries(meters, "sensor_type").withColumnRenamed(
        "sensor_type", "registered_type"
    )
    has_label = F.col("registered_type").isNotNull()
    fold_hash = F.col("lot")
    dataset = materialize(
        extract_meter_features(readings, least_rows).join(labels, "meter_id", "left")
    ).withColumns(
        {
            "features": array_to_vector(F.col("traits")),
            "lot": F.hash("meter_id", F.lit(seed)),
        }
    )
    fold_bounds = dataset.filter(has_label).approxQuantile(
        "lot", [i / folds for i in range(1, folds)], 0.001
    )
    fold = F.when(
        has_label, sum((fold_hash > bound).cast("int") for bound in fold_bounds)
    ).otherwise(folds)

    def predict_fold(fold_id: int) -> DataFrame:
        return _train_and_predict(
            dataset.filter(has_label & (fold != fold_id)),
            dataset.filter(fold == fold_id),
            num_trees,
            seed,
        )

    fold_ids = [row[0] for row in dataset.select(fold).distinct().collect()] or [folds]
    predictions = run_concurrently(
        readings.sparkSession, [partial(predict_fold, fold_id) for fold_id in fold_ids]
    )
    return reduce(DataFrame.unionByName, predictions)
