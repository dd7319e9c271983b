"""File listing and small-file I/O on any file system available to the session (HDFS, S3, local)."""

import json
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from wreckon.errors import InputError


class FileInfo(NamedTuple):
    """A file's URI, size in bytes, and modification time in epoch milliseconds."""

    uri: str
    size: int
    changed: int


def list_files(spark: SparkSession, pattern: str) -> list[FileInfo]:
    """Recursively list the files at paths matching a glob, including hidden ones, sorted by URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    pending = list(fs.globStatus(hadoop_path) or ())
    entries = []
    while pending:
        status = pending.pop()
        if status.isDirectory():
            pending += fs.listStatus(status.getPath())
        else:
            uri = spark._jvm.org.apache.hadoop.fs.Path(
                status.getPath().toString()
            ).toUri()
            entries.append(
                FileInfo(uri.toString(), status.getLen(), status.getModificationTime())
            )
    return sorted(entries)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists or is a glob pattern with at least one match."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) or bool(fs.globStatus(hadoop_path))


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise :class:`InputError` if it does not exist."""
    if not exists(spark, path):
        raise InputError(f"input not found: {path}")
    return path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file rather than a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or folder at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def delete(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path``. Use only for paths that the caller created in this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file."""
    write_bytes(spark, path, text.encode())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, require_path(spark, path))
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small, pretty-printed JSON document."""
    write_text(spark, path, json.dumps(document, ensure_ascii=False, indent=2) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    try:
        return json.loads(read_bytes(spark, path))
    except ValueError as error:
        raise InputError(f"unreadable JSON in {path}: {error}") from error


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
