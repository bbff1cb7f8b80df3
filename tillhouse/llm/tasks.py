"""Helpers for passing documents and sorted groups to Python workers in bounded-size Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Limits how many documents, and their results, are held as Python objects at a time.
_DOCUMENT_BATCH_SIZE = 128


def apply_document_udf(
    func: Callable[..., object], result_type: str, *input_cols: Column | str
) -> Column:
    """Apply ``func`` to each row in an Arrow UDF. It returns structs as tuples and arrays as lists or NumPy arrays."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for offset in range(0, len(columns[0]), _DOCUMENT_BATCH_SIZE):
            values = [
                column.slice(offset, _DOCUMENT_BATCH_SIZE).to_pylist()
                for column in columns
            ]
            chunks.append(pa.array(list(map(func, *values)), arrow_type))
        return pa.concat_arrays(chunks)

    return arrow_udf(apply, spark_type)(*input_cols)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` into batches of about ``target_rows`` rows without splitting a group."""
    pending = []
    for batch in batches:
        for offset in range(0, batch.num_rows, target_rows):
            combined = pa.concat_batches([*pending, batch.slice(offset, target_rows)])
            keys = combined[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                yield combined.slice(0, last_group_start)
            pending = [combined.slice(last_group_start)]
    yield from pending


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a 2D NumPy array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
