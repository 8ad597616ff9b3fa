"""Convert between Arrow batches and NumPy arrays inside tasks, in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

_SLICE_BYTES = 1 << 20


class _PickleByValue:
    """Wrapper that unpickles as ``value``. Classes are pickled by value, so executors do not need this package."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._pickled,)


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size that may contain instances of this package's classes."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def load_broadcast_uncached(broadcast: Broadcast) -> object:
    """Load a broadcast value from executor disk without caching it, so that a task can process many in turn."""
    path = getattr(broadcast, "_path", None)
    return broadcast.load_from_path(path) if path else broadcast.value


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at each ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array whose elements are ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes of each ``values[offsets[i]:offsets[i + 1]]``, without copying them."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_binary_array(
    array: pa.Array, dtype: type | np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of ``array``, treating nulls as empty. Inverse of :func:`binary_array`."""
    array = (array.fill_null(b"") if array.null_count else array).cast(
        pa.large_binary()
    )
    _, offset_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data_buffer[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def unpack_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of ``lists``. Inverse of :func:`list_array`."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def lists_to_numpy(lists: pa.ListArray) -> list[np.ndarray]:
    """Convert each list in an Arrow column to a NumPy array."""
    values = lists.values.to_numpy(zero_copy_only=False)
    return [values[start:end] for start, end in pairwise(lists.offsets.to_pylist())]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of all batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Iterate over slices of ``texts`` of about ``slice_bytes`` to limit memory use. A text is never split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
    return starmap(slice, pairwise([0, *split_indices.tolist(), len(texts)]))


def apply_text_udf(
    func: Callable[..., pa.Array | np.ndarray | list],
    result_type: str,
    text: Column,
    *extra_columns: Column,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of ``text`` and ``extra_columns``. It must return one value per row."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns):
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_text_slices(columns[0], slice_bytes)
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    apply.__name__ = func.__name__
    return F.arrow_udf(apply, spark_type)(text, *extra_columns)


def map_to_rows(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema_ddl: str,
    batch_rows: int = 4096,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields tuples. A batch of ``batch_rows`` tuples must fit in memory."""
    spark_schema = DataType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches):
        for rows in batched(func(batches), batch_rows):
            yield pa.record_batch(
                [
                    pa.array(values, dtype)
                    for values, dtype in zip(zip(*rows), arrow_schema.types)
                ],
                arrow_schema,
            )

    apply.__name__ = func.__name__
    return df.mapInArrow(apply, spark_schema)
