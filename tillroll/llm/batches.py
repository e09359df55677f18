"""Helpers for vectorised text processing in Arrow batches of a few megabytes."""

from __future__ import annotations

import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size, unless the session already has a limit configured.

    The operators need tens of bytes of working memory per byte of input.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "4m")


def release_memory() -> None:
    """Return unused memory held by the Arrow and NumPy allocators to the OS.

    Python workers are reused across tasks, and neither allocator can reuse the other's memory.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model with its code. Each Python worker deserialises it once."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def sanitize_text(column: Column | str) -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def make_arrow_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create a UDF from ``func``, which maps Arrow arrays to an array or list of ``return_type``."""
    limit_arrow_batch_size(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def run(*columns):
        values = func(*columns)
        release_memory()
        is_array = isinstance(values, pa.Array)
        return values.cast(arrow_type) if is_array else pa.array(values, arrow_type)

    return F.arrow_udf(run, spark_type)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names.

    Passing the struct through a generator evaluates it once, even if a later filter reads it.
    """
    expanded_df = df.select("*", F.inline(F.array(struct)))
    names = expanded_df.columns
    num_input_cols = len(df.columns)
    added_names = {name.lower() for name in names[num_input_cols:]}
    output_indices = [
        i
        for i, name in enumerate(names)
        if i >= num_input_cols or name.lower() not in added_names
    ]
    positional_df = expanded_df.toDF(*(f"c{i}" for i in range(len(names))))
    return positional_df.select(
        *(F.col(f"c{i}").alias(names[i]) for i in output_indices)
    )


def flatten_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the offsets that delimit them."""
    _, offsets_buffer, data_buffer = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert ``flatten_strings`` without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, then the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace. Return all words and the offsets delimiting each text's words."""
    parts = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(non_empty),
        lengths_to_offsets(non_empty)[parts.offsets.to_numpy()],
    )
