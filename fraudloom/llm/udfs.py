"""Arrow UDF helpers that process their input in chunks of bounded byte size."""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

CHUNK_BYTES = 2**20

# Pickle this subpackage by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def chunked_udf(
    transform: Callable[..., pa.Array],
    return_type: pa.DataType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``transform`` on chunks of at most ``chunk_bytes``, or on one oversized row.

    Results are streamed per chunk, so neither Python nor the JVM buffers the output of a whole batch.
    """

    def transform_batches(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(
                batch if isinstance(batch, tuple) else [batch], chunk_bytes
            ):
                yield transform(*chunk)

    return F.arrow_udf(transform_batches, from_arrow_type(return_type))


def map_texts(
    text: Column,
    transform: Callable[[list[str]], Sequence],
    return_type: pa.DataType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Map each complete text to one value with ``transform``, after applying ``sanitise_text``."""
    udf = chunked_udf(
        lambda texts: pa.array(transform(texts.to_pylist()), return_type),
        return_type,
        chunk_bytes,
    )
    return udf(sanitise_text(text))


def sanitise_text(text: Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def iter_chunks(
    arrays: Sequence[pa.Array], max_bytes: int
) -> Iterator[Sequence[pa.Array]]:
    """Split equal-length arrays into consecutive chunks of at most ``max_bytes`` in total, or of a single row."""
    midpoint = len(arrays[0]) // 2
    if midpoint == 0 or sum(array.nbytes for array in arrays) <= max_bytes:
        yield arrays
    else:
        yield from iter_chunks([array[:midpoint] for array in arrays], max_bytes)
        yield from iter_chunks([array[midpoint:] for array in arrays], max_bytes)
