"""Size thresholds for choosing between a simple execution plan and its large-data counterpart.

Both plans give the same result, so the thresholds only affect speed and memory use. They are read from the
Spark session config, so they can be set once for every job on a cluster.
"""

import math

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.matinee.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.matinee.maxBroadcastBytes"
MAX_LOCAL_BYTES = "spark.matinee.maxLocalBytes"
MAX_TASKS = 200_000
# Size tasks by row count, because narrow rows take ten times as much space in a sort or hash table as in a shuffle.
ROWS_PER_TASK = 500_000


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is too large for a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the size in bytes above which a table is shuffled instead of broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 * 2**20)))


def max_local_bytes(spark: SparkSession) -> int:
    """Return the size in bytes above which a model's working matrices are distributed, not held in one process."""
    return int(spark.conf.get(MAX_LOCAL_BYTES, str(256 * 2**20)))


def task_count(spark: SparkSession, work: float, work_per_task: float) -> int:
    """Return the number of tasks for a measured workload that is compute-heavy but shuffles little data.

    Adaptive query execution sizes partitions by bytes and would coalesce such work into too few tasks. The core
    count is only a lower bound, since a cluster with dynamic allocation starts with few cores.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        min(math.ceil(work / work_per_task), MAX_TASKS),
    )


def shard_count(spark: SparkSession, n_rows: int, min_rows: int, max_rows: int) -> int:
    """Return the number of shards for a pass in which every task receives and returns a full copy of the model.

    Uses one shard per core, unless that would make the shards smaller than ``min_rows`` or larger than ``max_rows``.
    """
    cores = spark.sparkContext.defaultParallelism
    return max(math.ceil(n_rows / max_rows), min(math.ceil(n_rows / min_rows), cores))
