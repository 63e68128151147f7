"""Lightweight metadata operations for Hadoop-compatible file systems."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Paths this process created with ``create_owned_path``. No other path is ever deleted.
_owned_paths: set[str] = set()


def join(folder: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(
    spark: SparkSession, folder: str, folders_only: bool = False
) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName()
        for status in file_system.listStatus(hadoop_path)
        if not folders_only or status.isDirectory()
    )


def get_modification_times(spark: SparkSession, folder: str) -> dict[str, float]:
    """Map the names of a folder's direct children to their modification times in epoch seconds."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return {
        status.getPath().getName(): status.getModificationTime() / 1000
        for status in statuses
    }


def count_matching(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the direct children of a folder that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, join(escape_glob(folder), pattern)
    )
    return len(file_system.globStatus(hadoop_path) or ())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system's scheme and authority."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its fully qualified path (see :func:`qualify_path`)."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    return qualify_path(spark, folder)


def create_owned_path(spark: SparkSession, path: str, is_folder: bool = True) -> None:
    """Create a folder or empty file that :func:`remove_owned_path` may delete. The path must not already exist."""
    if exists(spark, path):
        raise FileExistsError(path)
    (make_folder if is_folder else touch)(spark, path)
    _owned_paths.add(qualify_path(spark, path))


def remove_owned_path(spark: SparkSession, path: str) -> bool:
    """Delete a path only if this process created it with :func:`create_owned_path`. Return whether it was deleted."""
    if (qualified_path := qualify_path(spark, path)) not in _owned_paths:
        return False
    _owned_paths.discard(qualified_path)
    file_system, hadoop_path = _resolve_hadoop_path(spark, qualified_path)
    file_system.cancelDeleteOnExit(hadoop_path)
    return file_system.delete(hadoop_path, True)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder that Hadoop deletes when the application exits."""
    folder = join(parent, f"temporary-{uuid.uuid4().hex}")
    create_owned_path(spark, folder)
    file_system, hadoop_path = _resolve_hadoop_path(spark, qualify_path(spark, folder))
    file_system.deleteOnExit(hadoop_path)
    return folder


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a path that does not exist yet."""
    file_system, destination = _resolve_hadoop_path(spark, target)
    if file_system.exists(destination):
        raise FileExistsError(target)
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], destination):
        raise OSError(f"could not move {source} to {target}")


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document as UTF-8."""
    content = (json.dumps(document, indent=2, ensure_ascii=False) + "\n").encode(
        "utf-8"
    )
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, overwriting any existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, True).close()


def mark_complete(spark: SparkSession, folder: str, marker: str = "_COMPLETE") -> None:
    """Write a completion marker to a folder. The marker is empty, so it cannot be partially written."""
    touch(spark, join(folder, marker))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has the ``_COMPLETE`` marker written by :func:`mark_complete`."""
    return exists(spark, join(folder, "_COMPLETE"))
