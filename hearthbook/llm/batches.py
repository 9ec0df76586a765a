"""Size-bounded Arrow batching for steps that run NumPy or Python code inside Spark tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Bytes of text that a task processes at a time. Processing needs roughly 30 times this much memory.
SLICE_BYTES = 4 << 20


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split `weights` into consecutive slices. A slice's total exceeds `limit` by at most its last item's weight."""
    slice_ids = (np.cumsum(weights) - weights) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(weights)]))


def release_freed_memory() -> None:
    """Release the memory freed by Arrow and NumPy to the operating system.

    The two libraries keep freed memory in separate pools, and Spark reuses a worker for later steps. A worker would
    otherwise retain the peak size of both pools for the lifetime of its executor.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def slice_texts_by_bytes(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Apply `slice_by_weight` to the byte lengths of `texts`, releasing freed memory between slices."""
    for row_slice in slice_by_weight(pc.binary_length(texts).to_numpy(), limit):
        release_freed_memory()
        yield row_slice
    release_freed_memory()


def batch_by_weight(
    items: Iterable[T], weigh: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group items into batches by total weight. This is the streaming counterpart of `slice_by_weight`."""
    batch, batch_weight = [], 0
    for item in items:
        batch.append(item)
        batch_weight += weigh(item)
        if batch_weight >= limit:
            yield batch
            batch, batch_weight = [], 0
    if batch:
        yield batch


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values, without copying the values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def map_text_batches(
    df: DataFrame, func: Callable[[pa.Array], list[Any]], schema: str
) -> DataFrame:
    """Replace the last column, `text`, with the columns that `func` computes from it, `SLICE_BYTES` at a time.

    `schema` describes the new columns. Texts are never split, so an oversized text produces an oversized slice.
    """
    output_schema = StructType(
        [*df.schema.toNullable().fields[:-1], *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)
    limit = SLICE_BYTES

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts_by_bytes(batch["text"], limit):
                *passthrough_columns, texts = batch[row_slice].columns
                yield pa.record_batch(
                    [*passthrough_columns, *func(texts)], schema=arrow_schema
                )

    return df.mapInArrow(process_partition, output_schema)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[dict]], Iterator[dict]],
    schema: str,
    weigh: Callable[[dict], int] = lambda row: 0,
) -> DataFrame:
    """Stream each partition's rows through `func` in order. `weigh` gives the bytes in an output row's large fields."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)
    rows_per_chunk = 256
    row_overhead_bytes = 512

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows_per_chunk):
                yield from batch.slice(start, rows_per_chunk).to_pylist()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batch_by_weight(
            func(iter_rows(batches)),
            lambda row: weigh(row) + row_overhead_bytes,
            SLICE_BYTES,
        ):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return df.mapInArrow(process_partition, output_schema)
