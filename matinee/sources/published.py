"""Small tables that a stream replaces after every batch while dashboards read them concurrently."""

from pyspark.sql import DataFrame, SparkSession

from matinee.sources import files

# Writes rotate through this many folders, so a reader has two batch intervals to finish.
N_COPIES = 3
_MARKER = "_VERSION_"


def _list_versions(spark: SparkSession, folder: str) -> dict[int, str]:
    paths = (files.join(folder, f"copy-{index}") for index in range(N_COPIES))
    markers = (
        (name, path)
        for path in paths
        for name in files.list_names(spark, path)
        if name.startswith(_MARKER)
    )
    return {int(name.removeprefix(_MARKER)): path for name, path in markers}


def publish(df: DataFrame, output: str, name: str, version: int) -> None:
    """Overwrite the oldest copy of a Parquet table, then write its version marker.

    Readers use the copy with the highest version marker, so a failed write is invisible to them. A
    version that is already published, such as after a batch replay, is skipped.
    """
    spark = df.sparkSession
    folder = files.join(output, name)
    if version > max(_list_versions(spark, folder), default=-1):
        copy_path = files.join(folder, f"copy-{version % N_COPIES}")
        df.write.mode("overwrite").parquet(copy_path)
        files.mark_complete(spark, copy_path, f"{_MARKER}{version}")


def read_published(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the latest complete copy of a table."""
    versions = _list_versions(spark, files.join(output, name))
    if not versions:
        raise FileNotFoundError(f"{name} has not been published in {output} yet")
    return spark.read.parquet(versions[max(versions)])
