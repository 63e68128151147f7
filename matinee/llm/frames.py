"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from matinee.llm.kernels.texts import SLICE_BYTES, release_memory, iter_text_slices

BATCH_BYTES = 4 * 2**20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES``, unless the session already sets a limit.

    Both the JVM and the Python worker hold several off-heap copies of a batch, so Spark's default can
    exhaust an executor's memory overhead.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, mapping null to an empty string and invalid UTF-8 to the replacement character."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def text_udf(
    result_type: str,
    func_factory: Callable[[], Callable],
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply an Arrow UDF to the ``text`` column in size-bounded slices.

    ``func_factory`` is called once per task and returns the function that maps a slice to its results. Only
    the text is sent to Python, so other columns can have any type and no shuffle is needed.
    """
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            chunks = [
                pa.array(func(text_slice), arrow_type)
                for text_slice in iter_text_slices(texts, slice_bytes)
            ]
            yield pa.chunked_array(chunks, arrow_type).combine_chunks()
        del func
        release_memory()

    return F.arrow_udf(process_batches, spark_type)(sanitize_text())


def row_key() -> Column:
    """Return a null-safe join key that distinguishes documents even when their IDs are null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(sanitize_text()).alias("text_hash"),
    )


def nest_doc_columns(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all columns in a ``doc`` struct and add ``extra_columns`` alongside it, avoiding name collisions."""
    return docs.select(
        F.struct("*").alias("doc"),
        *(value.alias(name) for name, value in extra_columns.items())
    )


def unnest_doc_columns(
    nested_df: DataFrame, result_columns: Mapping[str, Column | str] | None = None
) -> DataFrame:
    """Reverse :func:`nest_doc_columns` and add ``result_columns``, replacing any columns with the same names."""
    result_columns = {
        name: F.col(value) if isinstance(value, str) else value
        for name, value in (result_columns or {}).items()
    }
    passthrough_names = [
        name
        for name in nested_df.schema["doc"].dataType.names
        if name.lower() not in result_columns
    ]
    columns = {name: F.col("doc")[name] for name in passthrough_names} | result_columns
    return nested_df.select(*(value.alias(name) for name, value in columns.items()))
