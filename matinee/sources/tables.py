"""Schemas and batch and streaming readers for the input tables."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.functions.genres import GENRE_FLAGS
from matinee.sources import files

RATING_COLUMNS = {
    "user_id": "bigint",
    "item_id": "bigint",
    "rating": "double",
    "ts": "bigint",
}
ITEM_COLUMNS = {"item_id": "bigint", "title": "string", "genres": "string"}
WIDE_ITEM_COLUMNS = {
    "item_id": "bigint",
    "title": "string",
    "release_date": "string",
    "video_release_date": "string",
    "info_url": "string",
    **dict.fromkeys(GENRE_FLAGS, "int"),
}
SESSION_DIMENSIONS = ("region_name", "device", "network", "abr_policy")
SESSION_FEATURES = (
    "rtt_ms",
    "throughput_mbps",
    "loss_pct",
    "cpu_load",
    "buffer_s",
    "bitrate_mbps",
)

SCHEMAS = {
    "ratings": RATING_COLUMNS,
    "rating_feed": {
        "event_id": "bigint",
        **RATING_COLUMNS,
        "arrived_at": "timestamp_ntz",
    },
    "movies": ITEM_COLUMNS,
    "movies_wide": WIDE_ITEM_COLUMNS,
    "stop_words": {"word": "string"},
    "dataset_lines": {
        "line_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "raw_line": "string",
    },
    "rec_requests": {
        "request_id": "bigint",
        "user_id": "bigint",
        "requested_at": "timestamp_ntz",
        "k": "int",
        "history_ids": "array<bigint>",
        "seen_ids": "array<bigint>",
    },
    "candidate_lists": {
        "user_id": "bigint",
        "ranker": "string",
        "slot": "int",
        "item_id": "bigint",
        "score": "double",
    },
    "user_factors": {"user_id": "bigint", "factors": "array<float>"},
    "item_factors": {"item_id": "bigint", "factors": "array<float>"},
    "qoe_sessions": {
        "session_id": "bigint",
        "started_at": "timestamp_ntz",
        **dict.fromkeys(SESSION_DIMENSIONS, "string"),
        "group_id": "bigint",
        **dict.fromkeys(SESSION_FEATURES, "double"),
        "y": "int",
    },
    "qoe_predictions": {
        "prediction_id": "bigint",
        "run_id": "string",
        "train_method": "string",
        "split_name": "string",
        "y_true": "int",
        "y_prob": "double",
        "group_id": "bigint",
        "env": "string",
        "scored_at": "timestamp_ntz",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    # The file source rejects the path of a single file, but accepts a glob pattern that matches it.
    pattern = files.join(data_dir, f"{{{name}.parquet}}")
    reader = spark.readStream.schema(to_ddl(SCHEMAS[name]))
    # The default maxFileAge would skip late-arriving files more than a week older than the latest file.
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(pattern)


def require_columns(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select the given columns, raising before any data is read if one is missing or has the wrong type."""
    actual_types = dict(rows.dtypes)
    errors = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in columns.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise ValueError("unexpected schema: " + "; ".join(errors))
    return rows.select(*columns)


def create_local_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as of model coefficients, that can be read without a Spark job."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
