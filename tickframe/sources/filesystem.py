"""Metadata operations on any Hadoop-compatible file system (HDFS, S3, local, etc.)."""

import uuid
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists, to avoid overwriting earlier output."""
    if exists(spark, path):
        raise FileExistsError(f"refusing to overwrite {path}")


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a qualified, percent-encoded URI, as Spark reports scanned files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, qualified_path = _resolve_hadoop_path(
        spark, fs.makeQualified(hadoop_path).toString()
    )
    return qualified_path.toUri().toString()


def safe_join(root: str, relative_path: str) -> str:
    """Join an untrusted relative path to ``root``, rejecting path traversal."""
    segments = [segment for segment in relative_path.split("/") if segment]
    if ".." in segments:
        raise ValueError(f"{relative_path!r} points outside its root folder")
    return "/".join([root.rstrip("/"), *segments])


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted non-hidden names in ``directory``, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_partition_dirs(
    spark: SparkSession, directory: str, column: str
) -> dict[str, str]:
    """Map each partition value of ``column`` under ``directory`` to its subdirectory name."""
    names = (
        name
        for name in list_child_names(spark, directory)
        if name.startswith(f"{column}=")
    )
    return {unquote(name.partition("=")[2]): name for name in names}


def make_dirs(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.mkdirs(hadoop_path)


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted on application exit."""
    temp_dir = f"{parent}/tickframe-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def remove_dir(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    require_absent(spark, target)
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
