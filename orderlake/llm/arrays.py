"""NumPy and Arrow helpers for code that runs inside Spark tasks.

A *ragged* array is a flat array of values with ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def ensure_importable_on_workers(spark: SparkSession) -> None:
    """Add the library to the ``PYTHONPATH`` of local Python workers. On a cluster, ship it with ``--py-files``."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[2])
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths, dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    if non_empty.any():
        sums[non_empty] = np.add.reduceat(
            values[: offsets[-1]], offsets[:-1][non_empty], dtype=dtype
        )
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first row and every row where any column differs from the previous row."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def chunk_row_ranges(offsets: np.ndarray, max_values: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges with at most ``max_values`` values each. An oversized row gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield start, end
        start = end


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a string or binary array as a zero-copy ragged array. The input must not contain nulls."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large_type = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer,
        np.int64 if is_large_type else np.int32,
        texts.offset + len(texts) + 1,
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def text_slices(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Yield slices of whole texts, about ``target_bytes`` each, to limit memory regardless of Spark's batch size."""
    for start, end in chunk_row_ranges(raw_bytes(texts)[1], target_bytes):
        yield texts[start:end]


def batch_slices(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice record batches by the byte size of their ``text`` column, like ``text_slices``."""
    for batch in batches:
        for start, end in chunk_row_ranges(raw_bytes(batch["text"])[1], target_bytes):
            yield batch[start:end]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    joined = str(raw_bytes(texts)[0], "utf-8")
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array containing the bytes of each row."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial rolling hash of every ``width`` consecutive unsigned values, in the input dtype.

    The high bits are the best mixed. Each pass doubles the window width, so the cost is logarithmic in ``width``.
    """
    if len(values) < width:
        return values[:0]

    def base_power(exponent: int) -> np.unsignedinteger:
        return values.dtype.type(pow(_GOLDEN_RATIO, exponent, 256**values.itemsize))

    hashes, current_width = values, 1
    for bit in f"{width:b}"[1:]:
        doubled = hashes[:-current_width] * base_power(current_width)
        doubled += hashes[current_width:]
        hashes, current_width = doubled, 2 * current_width
        if bit == "1":
            hashes = hashes[:-1]
            hashes *= base_power(1)
            hashes += values[current_width:]
            current_width += 1
    return hashes * base_power(1)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit values, so every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
