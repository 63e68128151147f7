"""Readers for headerless Latin-1 rating and movie files in the colon layout and the legacy tab layout.

The files have no quoting or escaping, and a title may contain any character except the separator.
Spark's CSV reader would treat some of those as special and accept numbers such as ``1e3``, so lines
are read as text, split, and validated against the declared schema.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.genres import GENRE_FLAGS, genres_from_flags
from matinee.sources import files
from matinee.sources.tables import ITEM_COLUMNS, RATING_COLUMNS, WIDE_ITEM_COLUMNS

ENCODING = "ISO-8859-1"
# Regex that a non-empty field must match, by data type.
_FIELD_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(?:\.[0-9]+)?",
    "string": r"[^\n]+",
}


@dataclass(frozen=True)
class FileFormat:
    """The name, separator, column types and required columns of a delimited file."""

    file_name: str
    separator: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()


class Layout(NamedTuple):
    """The formats of the ratings file and the items file in a dataset folder."""

    name: str
    ratings: FileFormat
    items: FileFormat


class ParseResult(NamedTuple):
    """Parsed rows with their source ``folder``, and rejected lines as ``folder, file_name, raw_line``."""

    accepted: DataFrame
    rejected: DataFrame


COLON_LAYOUT = Layout(
    "colon",
    FileFormat("ratings.dat", "::", RATING_COLUMNS),
    FileFormat("movies.dat", "::", ITEM_COLUMNS, required=("item_id",)),
)
TAB_LAYOUT = Layout(
    "tab",
    FileFormat("u.data", "\t", RATING_COLUMNS),
    FileFormat(
        "u.item",
        "|",
        WIDE_ITEM_COLUMNS | dict.fromkeys(GENRE_FLAGS, "bigint"),
        required=("item_id",),
    ),
)
# In order of precedence when a folder contains both layouts.
LAYOUTS = (COLON_LAYOUT, TAB_LAYOUT)


def detect_layout(spark: SparkSession, folder: str) -> Layout | None:
    """Return the first layout whose two files both exist in the folder, or ``None``."""
    file_names = set(files.list_names(spark, folder))
    matches = (
        layout
        for layout in LAYOUTS
        if {layout.ratings.file_name, layout.items.file_name} <= file_names
    )
    return next(matches, None)


def missing_layout_message(folder: str) -> str:
    """Build the error message for a folder that matches no supported layout."""
    expected_files = " nor ".join(
        f"{layout.ratings.file_name} with {layout.items.file_name}"
        for layout in LAYOUTS
    )
    return f"{folder} holds neither {expected_files}"


def read_lines(
    spark: SparkSession, folders: Sequence[str], file_name: str
) -> DataFrame:
    """Read the non-empty lines of the named file in each folder as ``folder, file_name, raw_line``.

    A large file may also be stored as a folder of the same name containing part files.
    """
    paths = [files.escape_glob(files.join(folder, file_name)) for folder in folders]
    file_name_col = F.lit(file_name)
    file_path, part_path = (
        F.substring_index("_metadata.file_path", "/", -depth) for depth in (2, 3)
    )
    folder = F.substring_index(
        F.when(F.col("_metadata.file_name") == file_name_col, file_path).otherwise(
            part_path
        ),
        "/",
        1,
    )
    return (
        spark.read.text(paths)
        .filter("value != ''")
        .select(
            F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B"))).alias("folder"),
            file_name_col.alias("file_name"),
            F.decode(F.col("value").cast("binary"), ENCODING).alias("raw_line"),
        )
    )


def parse_lines(lines: DataFrame, file_format: FileFormat) -> ParseResult:
    """Parse valid lines into typed columns and return malformed lines separately. Empty fields become null."""
    dtypes = file_format.columns
    row_pattern = r"\n".join(
        f"(?:{_FIELD_PATTERNS[dtype]})" + ("" if name in file_format.required else "?")
        for name, dtype in dtypes.items()
    )
    int_fields = ", ".join(
        f"get(fields, {i})"
        for i, dtype in enumerate(dtypes.values())
        if dtype == "bigint"
    )
    in_range = F.expr(
        f"forall(array({int_fields}), n -> octet_length(n) < 19 OR try_cast(n AS bigint) IS NOT NULL)"
    )
    is_valid = F.concat_ws("\n", "fields").rlike(rf"\A{row_pattern}\z") & in_range
    cast_exprs = [
        f"try_cast(nullif(get(fields, {i}), '') AS {dtypes[name]}) AS {name}"
        for i, name in enumerate(dtypes)
    ]
    # Lines never contain a newline, and splitting on a single literal character avoids compiling a regex per row.
    fields = F.split(
        F.replace("raw_line", F.lit(file_format.separator), F.lit("\n")), "\n"
    )
    # Exploding a single-element array prevents the optimizer from inlining the split at every reference.
    split_df = lines.withColumn("fields", F.explode(F.array(fields)))
    accepted = split_df.filter(is_valid).selectExpr("folder", *cast_exprs)
    if GENRE_FLAGS[0] in file_format.columns:
        accepted = accepted.select(
            "folder", "item_id", "title", genres_from_flags().alias("genres")
        )
    return ParseResult(accepted, split_df.filter(~is_valid).drop("fields"))


def read_files(
    spark: SparkSession, folders: Sequence[str], file_format: FileFormat
) -> ParseResult:
    """Read and parse files of one format from all the given folders in a single scan."""
    return parse_lines(read_lines(spark, folders, file_format.file_name), file_format)


def list_dataset_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Map the name of each immediate subfolder of ``root`` to its path."""
    return {
        name: files.join(root, name)
        for name in files.list_names(spark, root, folders_only=True)
    }


def read_dataset(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return a folder's ratings, its catalog deduplicated by item ID, and the rejected lines from both files.

    Both layouts produce the same schemas. Deduplication keeps the row that sorts first by title
    and genres, so the result does not depend on line order.
    """
    layout = detect_layout(spark, folder)
    if layout is None:
        raise FileNotFoundError(missing_layout_message(folder))
    ratings = read_files(spark, [folder], layout.ratings)
    items = read_files(spark, [folder], layout.items)
    first_entry = F.min(F.struct("title", "genres")).alias("entry")
    catalog = (
        items.accepted.groupBy("item_id").agg(first_entry).select("item_id", "entry.*")
    )
    return (
        ratings.accepted.drop("folder"),
        catalog,
        ratings.rejected.union(items.rejected),
    )
