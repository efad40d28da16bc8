"""Column functions computed over Arrow arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_ITEMS = 4 << 20


def offsets(column: pa.Array) -> np.ndarray:
    """Where each text (in bytes) or list (in items) of a column begins, and the end of the last."""
    if not len(column):
        return np.zeros(1, np.int64)
    return np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)


def slices(column: pa.Array, most: int = SLICE_ITEMS) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes of text (or list items) each; a longer row is a range of its own."""
    at, row = offsets(column), 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
        yield row, stop
        row = stop


def arrow_column(kind: T.DataType, start: Callable[[], Callable[..., pa.Array]],
                 most: int = SLICE_ITEMS) -> Callable[..., Column]:
    """A column function that works on slices of Arrow arrays.

    ``start()`` runs once per task and returns the function from arrays to an
    array of ``kind``.  It is given rows holding about ``most`` bytes of the
    first column's text at a time, so the memory it needs does not depend on how
    many rows Spark puts in a batch.
    """

    @F.arrow_udf(kind)
    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        work = start()
        for arrays in batches:
            arrays = arrays if isinstance(arrays, tuple) else (arrays,)
            made = [work(*[x.slice(a, b - a) for x in arrays]) for a, b in slices(arrays[0], most)]
            yield pa.concat_arrays(made) if made else work(*arrays)

    return run
