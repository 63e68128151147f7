"""Ingestion jobs for ratings and catalogues: load raw files, validate records and upsert changes."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.concurrency import run_in_parallel
from matinee.operators.ratings import (
    USER_ITEM_KEYS,
    classify_ratings,
    filter_incomplete_ratings,
    get_latest_ratings,
)
from matinee.sources import delimited, files
from matinee.sources.merged_table import MergedTable
from matinee.sources.outputs import write_table
from matinee.sources.tables import (
    RATING_COLUMNS,
    to_ddl,
    require_columns,
    create_local_table,
)

logger = logging.getLogger(__name__)


def load_files(
    spark: SparkSession, root: str, file_format: delimited.FileFormat, output_dir: str
) -> DataFrame:
    """Read the format's file from every folder containing it. Write malformed lines to ``output_dir/rejected``."""
    folders = delimited.list_dataset_folders(spark, root).values()
    matching_folders = [
        folder
        for folder in folders
        if file_format.file_name in files.list_names(spark, folder)
    ]
    parsed = delimited.read_files(spark, matching_folders, file_format)
    write_table(parsed.rejected, output_dir, "rejected")
    return parsed.accepted


def load_datasets(spark: SparkSession, root: str, output_dir: str) -> DataFrame:
    """Load every folder under ``root`` into the ``ratings``, ``items`` and ``rejected`` tables.

    Folders without a complete pair of files are logged, listed in ``errors.json`` and skipped.
    Returns the layout and line counts for each folder.
    """
    folders = delimited.list_dataset_folders(spark, root)
    layouts = {
        name: delimited.detect_layout(spark, path) for name, path in folders.items()
    }
    errors = {
        name: delimited.missing_layout_message(name)
        for name in folders
        if layouts[name] is None
    }
    for message in errors.values():
        logger.error(message)
    files.write_json(spark, files.join(output_dir, "errors.json"), errors)

    dfs_by_table = {"ratings": [], "items": [], "rejected": []}
    for layout in delimited.LAYOUTS:
        paths = [path for name, path in folders.items() if layouts[name] is layout]
        for table, file_format in (
            ("ratings", layout.ratings),
            ("items", layout.items),
        ):
            parsed = delimited.read_files(spark, paths, file_format)
            dfs_by_table[table].append(parsed.accepted)
            dfs_by_table["rejected"].append(parsed.rejected)

    def union_and_write(table: str) -> DataFrame:
        written_df = write_table(
            reduce(DataFrame.unionByName, dfs_by_table[table]), output_dir, table
        )
        return written_df.select("folder", F.lit(table).alias("kind"))

    lines_df = reduce(
        DataFrame.unionByName,
        run_in_parallel(
            spark, *(partial(union_and_write, table) for table in dfs_by_table)
        ),
    )
    counts_df = lines_df.groupBy("folder").agg(
        *(F.expr(f"count_if(kind = '{t}') AS n_{t}") for t in dfs_by_table)
    )
    layout_rows = [
        (name, layout.name if layout else "missing") for name, layout in layouts.items()
    ]
    return (
        create_local_table(spark, layout_rows, "folder string, layout string")
        .join(counts_df, "folder", "left")
        .fillna(0)
    )


def validate_ratings(
    ratings: DataFrame, items: DataFrame, output_dir: str
) -> DataFrame:
    """Split ratings into the ``quarantine`` and ``ratings`` tables and return counts by ``status``."""
    ratings = require_columns(ratings, RATING_COLUMNS)
    items = require_columns(items, {"item_id": "bigint"})
    quarantined_df, classified_df = run_in_parallel(
        ratings.sparkSession,
        lambda: write_table(
            filter_incomplete_ratings(ratings), output_dir, "quarantine"
        ),
        lambda: write_table(classify_ratings(ratings, items), output_dir, "ratings"),
    )
    return (
        quarantined_df.unionByName(classified_df)
        .groupBy("status")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("item_id").alias("n_items"),
        )
    )


def current_ratings_table(spark: SparkSession, table_dir: str) -> MergedTable:
    """Return the table that stores the latest rating for each user-item pair."""
    return MergedTable(spark, table_dir, to_ddl(RATING_COLUMNS), get_latest_ratings)


def upsert_ratings(table: MergedTable, ratings: DataFrame) -> int:
    """Upsert ratings, keeping the latest for each user-item pair. Return the new table version."""
    return table.merge(get_latest_ratings(ratings.select(*RATING_COLUMNS)))


def get_changes_since(table: MergedTable, version: int) -> DataFrame:
    """Return the current ratings, each marked ``inserted``, ``updated`` or ``kept`` relative to ``version``."""
    previous_df = table.read(version).selectExpr(
        *USER_ITEM_KEYS, "struct(rating, ts) AS before"
    )
    return (
        table.read()
        .join(previous_df, USER_ITEM_KEYS, "left")
        .selectExpr(
            *RATING_COLUMNS,
            "CASE WHEN before IS NULL THEN 'inserted' WHEN before = struct(rating, ts) THEN 'kept' "
            "ELSE 'updated' END AS outcome",
        )
    )
