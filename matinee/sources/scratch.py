"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from matinee.sources import files

# Folders created by ``materialize`` during this thread's current step, if any.
_step_folders: ContextVar[list[str]] = ContextVar("step_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, falling back to the context's checkpoint directory.

    Only a local-mode session may leave both unset. It gets a temporary folder that is deleted on exit.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = files.make_temporary_folder(spark, tempfile.gettempdir())
    if checkpoint_dir is None:
        context.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return files.join(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def measured(df: DataFrame, *aggregates: Column | str) -> tuple:
    """Return a :func:`checkpoint` of the DataFrame, followed by aggregates observed in the same job."""
    observation = Observation()
    columns = (F.expr(agg) if isinstance(agg, str) else agg for agg in aggregates)
    checkpointed_df = checkpoint(
        df.observe(observation, *(col.alias(f"m{i}") for i, col in enumerate(columns)))
    )
    metrics = observation.get
    return checkpointed_df, *(metrics[f"m{i}"] for i in range(len(aggregates)))


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet, for large tables that are scanned many times.

    Later scans benefit from column pruning and from partition pruning on ``partition_by``. Partition
    columns come last. The table is deleted when the application or enclosing :func:`materialize_step` ends.
    """
    spark = df.sparkSession
    folder = files.make_temporary_folder(spark, get_shared_folder(spark))
    _step_folders.get([]).append(folder)
    table_path = files.join(folder, "rows")
    df.write.partitionBy(*partition_by).parquet(table_path)
    return spark.read.schema(df.schema).parquet(table_path)


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize a step's result and delete its intermediate tables. No other result may depend on them."""
    folders = []
    token = _step_folders.set(folders)
    try:
        result = materialize(step())
        result_folder = folders.pop()
    finally:
        _step_folders.reset(token)
        for folder in folders:
            files.remove_owned_path(spark, folder)
    _step_folders.get([]).append(result_folder)
    return result
