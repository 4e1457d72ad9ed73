"""Run NumPy code over text columns in bounded slices, independent of Spark's Arrow batch size."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 18
SLICE_ROWS = 256

_WHITESPACE_PATTERN = re.compile(rb"[\x20\x09-\x0D]")


class Ragged(NamedTuple):
    """A ragged array of variable-length rows: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of_rows(rows: list[np.ndarray], dtype: type) -> "Ragged":
        """Concatenate the given rows into a ragged array."""
        return Ragged(
            np.concatenate([np.empty(0, dtype), *rows]), np.cumsum([0, *map(len, rows)])
        )

    def row(self, index: int) -> np.ndarray:
        """Return the values of one row."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow array with one list per row."""
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def to_binaries(self) -> pa.Array:
        """Convert to an Arrow array of each row's raw bytes, which Spark transfers much faster than lists."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def make_sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on bounded slices of non-null strings, lists or structs of them."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slices(batch):
                yield func(batch[row_slice])

    apply.__name__ = func.__name__
    # The UDF is deterministic. Marking it otherwise only stops the optimizer from re-evaluating it for every reference.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def slices(values: pa.Array) -> Iterator[slice]:
    """Yield size-bounded slices over an array of strings or lists. An oversized value gets its own slice."""
    offsets, start = _offsets(values), 0
    while start < len(values):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def iter_text_chunks(texts: pa.Array) -> Iterator[Ragged]:
    """Yield the UTF-8 bytes of one slice of texts. A single long text is split into chunks at whitespace."""
    offsets = _offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    if len(texts) > 1:
        yield Ragged(data, offsets - offsets[0])
        return
    while whitespace := _WHITESPACE_PATTERN.search(data.data, SLICE_BYTES):
        yield Ragged(data[: whitespace.start()], np.array([0, whitespace.start()]))
        data = data[whitespace.start() :]
    yield Ragged(data, np.array([0, len(data)]))


def code_points(texts: Ragged) -> Ragged:
    """Decode rows of UTF-8 bytes into Unicode code points."""
    codes = np.frombuffer(texts.values.tobytes().decode().encode("utf-32-le"), "<u4")
    continuation_indices = np.flatnonzero((texts.values & 0xC0) == 0x80)
    return Ragged(
        codes, texts.bounds - np.searchsorted(continuation_indices, texts.bounds)
    )


def joined(binaries: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Concatenate all rows of a column produced by ``Ragged.to_binaries`` into one flat array."""
    return np.frombuffer(b"".join(binaries.to_pylist()), dtype)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size with its code. Each Python worker loads it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    def __init__(self, model: object) -> None:
        self._model = model

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._model),)


def _offsets(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(map(_offsets, values.flatten()))
    is_large_type = values.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(values.type)
    raw_offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large_type else np.int32,
        values.offset + len(values) + 1,
    )
    return raw_offsets[values.offset :].astype(np.int64)
