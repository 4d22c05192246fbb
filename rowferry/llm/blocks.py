"""Apply vectorized kernels to a column inside Spark tasks, in blocks of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 2 << 20
_ROW_BYTES = 64

Kernel = Callable[[pa.Array], Sequence]


class Ragged(NamedTuple):
    """Variable-length rows stored in one flat array. Row i is values[bounds[i]:bounds[i + 1]]."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: Sequence[int]) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array for Spark, reinterpreting uint64 hashes as int64."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), values)


def ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of `counts[i]` values starting at `starts[i]`, spaced by `step`."""
    offsets = np.cumsum(counts) - counts
    return np.repeat(starts - step * offsets, counts) + np.arange(
        0, step * counts.sum(), step
    )


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of a string array's UTF-8 bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by last-column size. A block may exceed `limit` by at most its final row."""
    for batch in filter(len, batches):
        values = batch.columns[-1]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
        split_indices = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit)) + 1
        for start, end in pairwise([0, *split_indices, len(batch)]):
            yield batch.slice(start, end - start)


def map_blocks(
    df: DataFrame, kernel: Kernel, schema: str, limit: int = BLOCK_BYTES
) -> DataFrame:
    """Replace the last column with the columns that `kernel` computes from it, without a shuffle.

    The kernel takes a block of values and returns one array of that length per `schema` column.
    """
    kernel_schema = StructType.fromDDL(schema)
    output_schema = StructType([*df.schema.fields[:-1], *kernel_schema.fields])
    arrow_types = to_arrow_schema(kernel_schema).types
    column_names = output_schema.names

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches, limit):
            *passthrough_cols, values = block.columns
            computed_cols = map(pa.array, kernel(values), arrow_types)
            yield pa.record_batch(
                [*passthrough_cols, *computed_cols], names=column_names
            )

    return df.mapInArrow(apply_kernel, output_schema)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object along with its class definition. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_Pickled(cloudpickle.dumps(value)))


class _Pickled(bytes):
    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)
