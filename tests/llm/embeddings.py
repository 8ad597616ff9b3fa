"""Small embedding datasets and a reference implementation of their quantization."""

import math
import random

import numpy as np

from tests.support import create_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def create_embeddings_df(spark, rows, num_partitions=3):
    return create_df(spark, EMBEDDINGS_SCHEMA, rows).repartition(num_partitions)


def random_rows(num_rows, dimensions, seed=0, first_id=0):
    rng = random.Random(seed)
    return [
        (first_id + n, [rng.gauss(n % 3 - 1, 0.7) for _ in range(dimensions)])
        for n in range(num_rows)
    ]


def invalid_rows(dimensions, first_id=9000):
    invalid_values = (None, math.nan, math.inf, -math.inf)
    return [
        (first_id, None),
        *(
            (first_id + 100 * n, [value] + [0.5] * (dimensions - 1))
            for n, value in enumerate(invalid_values, 1)
        ),
    ]


def quantize_rows(rows):
    """Return the valid rows with each component cast to float32, scaled by 1024 and floored."""
    return [
        (vec_id, [math.floor(1024 * float(np.float32(value))) for value in vector])
        for vec_id, vector in rows
        if vector is not None
        and all(value is not None and math.isfinite(value) for value in vector)
    ]
