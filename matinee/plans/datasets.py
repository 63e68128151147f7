"""Queries that load raw dataset files after extracting them from the ``dataset_lines`` archive table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.jobs import ingest
from matinee.operators.content import collapse_genre_flags
from matinee.sources.delimited import COLON_LAYOUT, TAB_LAYOUT, FileFormat
from matinee.sources.line_archive import unpack_lines
from matinee.sources.scratch import new_folder
from matinee.sources.tables import read_table


def _load_dataset_files(
    spark: SparkSession, data_dir: str, file_format: FileFormat
) -> DataFrame:
    lines_df = read_table(spark, data_dir, "dataset_lines").filter(
        F.col("file_name") == file_format.file_name
    )
    output_dir = new_folder(spark, "raw-files")
    return ingest.load_files(
        spark, unpack_lines(lines_df, output_dir), file_format, output_dir
    )


def read_ratings_colon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of every ``ratings.dat`` into typed columns."""
    return _load_dataset_files(spark, data_dir, COLON_LAYOUT.ratings)


def read_items_colon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of every ``movies.dat``, preserving titles verbatim."""
    return _load_dataset_files(spark, data_dir, COLON_LAYOUT.items)


def read_ratings_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of every ``u.data`` into typed columns."""
    return _load_dataset_files(spark, data_dir, TAB_LAYOUT.ratings)


def read_items_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of every ``u.item``, collapsing the genre flags into a single string."""
    return _load_dataset_files(spark, data_dir, TAB_LAYOUT.items)


def load_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all dataset folders into shared tables and return each folder's layout and line counts."""
    output_dir = new_folder(spark, "datasets")
    input_dir = unpack_lines(read_table(spark, data_dir, "dataset_lines"), output_dir)
    return ingest.load_datasets(spark, input_dir, output_dir)


def genres_from_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the 19 genre flags of the ``movies_wide`` catalogue into a single string column."""
    return collapse_genre_flags(read_table(spark, data_dir, "movies_wide"))
