"""Restore raw dataset folders from an archive table with one row per line."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.sources import files
from matinee.sources.delimited import ENCODING


def unpack_lines(lines: DataFrame, output_dir: str) -> str:
    """Write ``folder, file_name, raw_line`` rows as Latin-1 files and return their root folder.

    Each file is written as a folder of part files, which allows parallel writes without a shuffle.
    Line order is not significant in these formats and is not preserved.
    """
    spark = lines.sparkSession
    staging_dir = files.join(output_dir, "staging")
    root = files.join(output_dir, "datasets")
    # The text sink writes a string's bytes unchanged, and the cast does not re-encode them.
    encoded_line = F.encode("raw_line", ENCODING).cast("string")
    lines.select("folder", "file_name", encoded_line).write.partitionBy(
        "folder", "file_name"
    ).text(staging_dir)
    for folder in files.list_names(spark, staging_dir, folders_only=True):
        for name in files.list_names(
            spark, files.join(staging_dir, folder), folders_only=True
        ):
            partition_values = (
                unquote(segment.partition("=")[2]) for segment in (folder, name)
            )
            files.move(
                spark,
                files.join(staging_dir, folder, name),
                files.join(root, *partition_values),
            )
    return root
