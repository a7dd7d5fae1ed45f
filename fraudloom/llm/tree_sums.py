"""Tree aggregation of one dense vector per task, with bounded fan-in for every task and the driver."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN_IN = 64
BLOCK_CELLS = 2**15


def tree_sum(
    rows: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type = np.float64,
) -> np.ndarray:
    """Sum per-task accumulators. Each starts as zeros, and ``accumulate`` adds one batch of ``rows`` to it in place.

    Accumulators are shuffled in blocks, and each tree level merges ``FAN_IN`` blocks into one. ``rows`` should be
    read directly from files, because getting the partition count of a plan with a shuffle would execute it.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(shape, dtype)
        for batch in batches:
            accumulate(acc, batch)
        for start in range(0, acc.size, BLOCK_CELLS):
            if (cells := acc.ravel()[start : start + BLOCK_CELLS]).any():
                yield pa.record_batch({"start": [start], "cells": [cells.tobytes()]})

    def merge_blocks(blocks: pa.Table) -> pa.Table:
        cells = sum(
            np.frombuffer(block.as_buffer(), dtype)
            for block in blocks.sort_by("child")["cells"]
        )
        return pa.table(
            {
                "node": blocks["node"][:1],
                "start": blocks["start"][:1],
                "cells": [cells.tobytes()],
            }
        )

    partial_sums = rows.mapInArrow(
        sum_partition, "start long, cells binary"
    ).withColumn("node", F.spark_partition_id())
    num_nodes = rows.rdd.getNumPartitions()
    while num_nodes > 1:
        with_parents = partial_sums.withColumns(
            {"child": F.col("node"), "node": F.floor(F.col("node") / FAN_IN)}
        )
        partial_sums = with_parents.groupBy("node", "start").applyInArrow(
            merge_blocks, "node long, start long, cells binary"
        )
        num_nodes = -(-num_nodes // FAN_IN)
    total = np.zeros(shape, dtype)
    for start, cells in partial_sums.select("start", "cells").collect():
        total.ravel()[start : start + BLOCK_CELLS] += np.frombuffer(cells, dtype)
    return total
