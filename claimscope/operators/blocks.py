"""Rows of numbers cached as matrices, for fits that read the same rows many times.

A column of numbers is turned into Arrow data value by value in every pass. A block is turned once: each later pass
only hands its bytes to Python.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.operators.workers import ship_by_value


def row_blocks(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The numbers in ``cols``, none of them missing, as cached blocks of some thousand rows; the caller releases them.

    Fits that need only the first columns can share the blocks.
    """
    dims = len(cols)

    def pack(batches):
        for batch in batches:
            found = list(matrices([batch], dims))
            yield pa.RecordBatch.from_pydict({"block": pa.array([x.tobytes() for x in found], pa.binary()), "rows": pa.array([len(x) for x in found], pa.int32())})

    return rows.select(*[F.col(c).cast("double") for c in cols]).mapInArrow(pack, "block binary, rows int").persist(StorageLevel.MEMORY_AND_DISK)


def matrices(batches, dims: int) -> Iterator[np.ndarray]:
    """The first ``dims`` numbers of each row, from Arrow batches that hold either blocks or columns of numbers."""
    for batch in batches:
        if pa.types.is_binary(batch.schema.field(0).type):
            for block, rows in zip(batch.column(0), batch.column(1).to_pylist()):
                yield np.ascontiguousarray(np.frombuffer(block.as_buffer()).reshape(rows, -1)[:, :dims])
        elif batch.num_rows:
            yield np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(dims)]).astype(float)


ship_by_value(__name__)
