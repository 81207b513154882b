"""Utilities for small files on any Hadoop-compatible file system."""

import json
import posixpath
import re
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from lapsewise.errors import InputError

# File name prefixes left by a complete or partial Spark write, including checksum files.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(part-\d+-|_SUCCESS|_temporary|__magic|spark-staging-)"
)


def join(folder: str, *names: str) -> str:
    return posixpath.join(str(folder), *names)


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def absolute_uri(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``InputError`` if the path contains anything other than previous Spark output."""
    for name in list_names(spark, path):
        if not _SPARK_OUTPUT_PATTERN.match(name):
            raise InputError(
                f"cannot overwrite {path}: {name} is not part of a job's output"
            )


def size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return a fingerprint of a path that changes when files are added, renamed or rewritten.

    Only metadata is read. For a directory, ``stamp`` hashes the path, size and modification time
    of every data file under it.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    if fs.isFile(hadoop_path):
        stamp = fs.getFileStatus(hadoop_path).getModificationTime()
    else:
        listing = spark.read.load(str(path), "binaryFile", recursiveFileLookup=True)
        stamp = listing.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    return {
        "path": absolute_uri(spark, path),
        "files": summary.getFileCount(),
        "bytes": summary.getLength(),
        "stamp": stamp,
    }


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, document: Any, path: str) -> None:
    """Write one JSON document, overwriting the file."""
    content = json.dumps(document, indent=2, ensure_ascii=False) + "\n"
    write_bytes(spark, content.encode(), path)


def write_bytes(spark: SparkSession, content: bytes, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish_json(spark: SparkSession, document: Any, path: str) -> None:
    """Atomically create a JSON file. Raises ``FileExistsError`` if it already exists."""
    tmp_path = join(posixpath.dirname(path), unique_name(".draft"))
    write_json(spark, document, tmp_path)
    fs, target = resolve_hadoop_path(spark, path)
    if fs.exists(target) or not fs.rename(
        resolve_hadoop_path(spark, tmp_path)[1], target
    ):
        raise FileExistsError(f"another writer has published {path}")


def publish_json_version(spark: SparkSession, document: Any, folder: str) -> None:
    """Atomically write a document as the next numbered version in a directory."""
    publish_json(
        spark,
        document,
        join(folder, f"{len(_list_json_versions(spark, folder)):010d}.json"),
    )


def read_latest_json(spark: SparkSession, folder: str) -> Any:
    """Return the latest document version in a directory, or None if there is none."""
    names = _list_json_versions(spark, folder)
    return read_json(spark, join(folder, names[-1])) if names else None


def _list_json_versions(spark: SparkSession, folder: str) -> list[str]:
    return [name for name in list_names(spark, folder) if name.endswith(".json")]
