"""Sinks for tables, reports and prediction exports.

Each sink writes to a named subfolder of the output folder and overwrites only within it, never the
output folder itself. Each returns the written data, read back with an explicit schema.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matinee.functions.classification import predicted_label
from matinee.sources import files
from matinee.sources.tables import to_ddl

RUN_COLUMNS = {"run_id": "string", "train_method": "string"}
# The columns of an exported prediction file, in order.
PREDICTION_FILE_COLUMNS = {
    "y_true": "int",
    "y_prob": "double",
    "y_pred": "int",
    "group": "bigint",
    "env": "string",
}
_CSV_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "escape": '"',
}


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a DataFrame as a Parquet table."""
    path = files.join(folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(
    df: DataFrame, folder: str, name: str, runs: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as UTF-8 JSON Lines.

    If ``runs`` is given, partition by those columns and overwrite only the partitions present in ``df``.
    """
    writer = df.write.mode("overwrite").option("ignoreNullFields", False)
    if runs:
        writer = writer.partitionBy(*runs).option("partitionOverwriteMode", "dynamic")
    writer.json(files.join(folder, name))
    return read_report(df.sparkSession, folder, name, df.schema)


def read_report(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read a report, failing on any line that does not match the schema."""
    return spark.read.json(files.join(folder, name), schema, mode="FAILFAST").select(
        *schema.names
    )


def write_predictions(
    predictions: DataFrame, folder: str, runs: Mapping[str, str] = RUN_COLUMNS
) -> DataFrame:
    """Export predictions with their predicted labels as CSV, partitioned by run. Other runs are preserved."""
    export_df = predictions.withColumn("y_pred", predicted_label()).withColumnRenamed(
        "group_id", "group"
    )
    writer = (
        export_df.select(*runs, *PREDICTION_FILE_COLUMNS)
        .write.mode("overwrite")
        .partitionBy(*runs)
    )
    writer.options(partitionOverwriteMode="dynamic", **_CSV_OPTIONS).csv(
        files.join(folder, "predictions")
    )
    return read_predictions(predictions.sparkSession, folder, runs)


def read_predictions(
    spark: SparkSession, folder: str, runs: Mapping[str, str] = RUN_COLUMNS
) -> DataFrame:
    """Read all exported runs; the run columns come from the partition paths."""
    reader = spark.read.schema(to_ddl({**PREDICTION_FILE_COLUMNS, **runs})).options(
        mode="FAILFAST", **_CSV_OPTIONS
    )
    # An empty field reads as null with any nullValue; a non-empty nullValue keeps a quoted "" as an empty string.
    df = reader.csv(files.join(folder, "predictions"), nullValue="\0", multiLine=True)
    # Empty strings are written to the null partition. Run columns are never null, so restore them to "".
    df = df.fillna("", list(runs))
    return df.select(*runs, *PREDICTION_FILE_COLUMNS).withColumnRenamed(
        "group", "group_id"
    )
