"""Write pages as WARC (web archive) files and read them back with digest verification.

Tasks stream files through ``pyarrow.fs``, so memory use depends on record size rather than file size.
The folder must be accessible from all executors: ``hdfs://``, ``s3://``, ``gs://`` or a shared mount.
"""

from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.llm.frames import limit_arrow_batch_size
from matinee.llm.kernels import archives
from matinee.llm.lookups import join_sparse
from matinee.operators.skew import join_lookup
from matinee.sources import files
from matinee.sources.scratch import materialize

RECORD_SCHEMA = (
    "file string, offset bigint, record_type string, record_id string, refers_to_record string, "
    "date string, url string, page_id bigint, payload binary, fault string"
)
_BATCH_BYTES = 4 * 2**20


def plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's ``payload`` and, for revisits, the id of the ``original`` page it duplicates."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )
    originals = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    joined = join_sparse(
        pages, materialize(originals.drop("copies")), "digest", "left", row_bytes=64
    )
    return joined.select(
        "page_id", "url", "payload", F.nullif("original", "page_id").alias("original")
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest page id is written
    as a response and the rest as revisits. Rows tied for that id are all responses, as are duplicates whose
    ids are all null. Null html becomes an empty payload, and a null url becomes ``urn:page:<id>``. Empty
    input produces an empty folder.

    Each task writes to a hidden temporary file and then renames it, so a retry replaces the entire file.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    folder_uri = files.make_folder(spark, folder)
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches):
        if (batch := next(batches, None)) is None:
            return
        (file_system, path), task_context, n_records = (
            archives.locate(folder_uri),
            TaskContext.get(),
            0,
        )
        temp_path = f"{path}/.attempt-{task_context.taskAttemptId()}"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            while batch is not None:
                for row in zip(*batch.columns):
                    stream.write(
                        archives.encode_record(
                            *(value.as_py() for value in row), timestamp
                        )
                    )
                n_records, batch = n_records + len(batch), next(batches, None)
        file_system.move(
            temp_path, f"{path}/part-{task_context.partitionId():05}.warc.gz"
        )
        yield pa.record_batch({"n_records": [n_records]})

    limit_arrow_batch_size(spark)
    partition_counts = plan_records(pages, min_revisit_bytes).mapInArrow(
        write_partition, "n_records bigint"
    )
    (n_records,) = partition_counts.agg(F.sum("n_records")).first()
    files.mark_complete(spark, folder)
    return n_records or 0


def read_warc(
    spark: SparkSession, folder: str, strict: bool = True, whole_files: bool = False
) -> DataFrame:
    """Read the ``.warc.gz`` files under a folder into one row per record. Revisits have no ``payload``.

    Block and payload digests are verified. A corrupt record raises an error or, with ``strict=False``, yields a
    row with ``fault`` set; the rest of that file is read only if the fault was a digest mismatch. With
    ``whole_files``, Spark loads each file in full, which works on any storage it supports but only up to 2 GB.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def open_stream(entry: pa.StructScalar) -> pa.NativeFile:
        if whole_files:
            return pa.BufferReader(entry["content"].as_buffer())
        file_system, path = archives.locate(entry["path"].as_py())
        return file_system.open_input_stream(path, compression=None, buffer_size=2**20)

    def read_files(batches):
        rows, n_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_struct_array()):
            file_path = entry["path"].as_py()
            with open_stream(entry) as stream:
                for record in archives.read_records(stream):
                    if strict and "fault" in record:
                        raise archives.ArchiveError(
                            f"{file_path}, byte {record['offset']}: {record['fault']}"
                        )
                    rows.append({"file": file_path, **record})
                    n_bytes += len(record.get("payload", b"")) + 1000
                    if n_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    columns = ["path", "content"] if whole_files else ["path"]
    return (
        reader.load(files.escape_glob(str(folder)))
        .select(columns)
        .mapInArrow(read_files, schema)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill nulls in each revisit's ``columns`` from its response, and add that response's page id as ``refers_to``.

    A revisit whose response is missing from ``records`` keeps its nulls.
    """
    records = materialize(records)
    referenced_ids = materialize(
        records.select(F.col("refers_to_record").alias("record_id")).dropna().distinct()
    )
    responses = join_lookup(
        records.where("record_type != 'revisit'"),
        referenced_ids,
        "record_id",
        "left_semi",
        row_bytes=80,
    )
    responses = responses.groupBy(F.col("record_id").alias("refers_to_record"))
    responses = materialize(
        responses.agg(F.min(F.struct("page_id", *columns)).alias("response"))
    )
    row_bytes = F.octet_length(F.to_json("response")) + 80
    revisits = join_lookup(
        records.where("refers_to_record IS NOT NULL"),
        responses,
        "refers_to_record",
        "left",
        row_bytes,
    )
    filled_columns = {
        name: F.coalesce(name, F.col("response")[name]) for name in columns
    }
    revisits = revisits.withColumns(
        {**filled_columns, "refers_to": F.col("response.page_id")}
    ).drop("response")
    return records.where("refers_to_record IS NULL").unionByName(
        revisits, allowMissingColumns=True
    )
