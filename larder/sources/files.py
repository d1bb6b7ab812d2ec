"""Folder listing and small-file I/O for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Schemes where a folder rename is metadata-only. An object store would copy every file.
_RENAMING_SCHEMES = ("file", "hdfs")


def child(folder: str, name: str) -> str:
    """Join ``folder`` and ``name``, rejecting names that would not resolve to a direct child."""
    if name.strip() in ("", ".", "..") or set(name) & set("/\\:"):
        raise ValueError(f"{name!r} is not a plain file or folder name")
    return f"{folder.rstrip('/')}/{name}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time in milliseconds since the epoch."""
    fs, hadoop_path = locate(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted, non-hidden entry names, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entry_names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in entry_names if not _is_hidden(name))


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last matching name in sort order, without fetching the others from the JVM."""
    fs, hadoop_path = locate(spark, pattern)
    sorted_matches = fs.globStatus(hadoop_path)
    return sorted_matches[-1].getPath().getName() if sorted_matches else None


def find_first_file(spark: SparkSession, path: str) -> str | None:
    """Return the first non-empty, non-hidden file at ``path``, which may be a file or a folder."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    listing = fs.listStatusIterator(hadoop_path)
    while listing.hasNext():
        status = listing.next()
        if (
            status.isFile()
            and status.getLen()
            and not _is_hidden(status.getPath().getName())
        ):
            return status.getPath().toString()
    return None


def read_bytes(spark: SparkSession, path: str, limit: int | None = None) -> bytes:
    """Read a whole file or its first ``limit`` bytes, decompressing based on the file extension."""
    fs, hadoop_path = locate(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(fs.getConf()).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        if codec:
            stream = codec.createInputStream(stream)
        return bytes(
            stream.readAllBytes() if limit is None else stream.readNBytes(limit)
        )
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    return json.loads(read_bytes(spark, path))


def create_json(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Atomically create a JSON file. An existing file is never overwritten."""
    temp_path = child(path.rpartition("/")[0], f"_draft-{uuid4().hex}")
    fs, hadoop_path = locate(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(record, indent=2, default=str).encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder, failing if the destination already exists."""
    fs, source_path = locate(spark, source)
    _, destination_path = locate(spark, destination)
    if fs.exists(destination_path):
        raise FileExistsError(destination)
    fs.mkdirs(destination_path.getParent())
    if not fs.rename(source_path, destination_path):
        raise OSError(f"Could not rename {source} to {destination}")


def renames_at_once(spark: SparkSession, source: str, destination: str) -> bool:
    """Return whether a folder ``rename`` between these paths is metadata-only."""
    source_uri, destination_uri = (
        locate(spark, path)[0].getUri() for path in (source, destination)
    )
    return (
        source_uri.equals(destination_uri)
        and source_uri.getScheme() in _RENAMING_SCHEMES
    )


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path``, for which PySpark has no public accessor."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))
