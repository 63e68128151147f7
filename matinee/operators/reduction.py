"""Tree aggregation of one model-sized array per partition."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Limits on how many arrays one process sums at once. The byte limit lowers the fan-in for large arrays.
MAX_FAN_IN = 64
MAX_FAN_IN_BYTES = 128 * 2**20


def sum_over_partitions(
    rows: DataFrame,
    n_partitions: int,
    size: int,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition and sum the results into a flat array of ``size`` elements.

    Uses tree aggregation over successive shuffles, so the data received by any one process does not
    grow with the number of partitions.
    """

    def to_record_batch(array):
        return pa.record_batch({"array": [np.asarray(array, np.float64).tobytes()]})

    def compute_partial(batches):
        yield to_record_batch(partition_fn(batches))

    def sum_partials(batches):
        total = sum(
            np.frombuffer(value.as_py())
            for batch in batches
            for value in batch["array"]
        )
        if np.ndim(total):
            yield to_record_batch(total)

    partials = rows.mapInArrow(compute_partial, "array binary")
    fan_in = max(2, min(MAX_FAN_IN, MAX_FAN_IN_BYTES // (8 * size)))
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        partials = partials.repartition(n_partitions).mapInArrow(
            sum_partials, "array binary"
        )
    return sum(
        (np.frombuffer(array) for (array,) in partials.collect()), np.zeros(size)
    )
