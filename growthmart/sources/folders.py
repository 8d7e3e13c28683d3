"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from contextlib import closing
from typing import Any
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, which resolves the same way in every application."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI from `qualify_path` to a PyArrow file system and path for use in Python tasks."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), "/:@"))


def build_glob_pattern(spark: SparkSession, paths: list[str]) -> str:
    """Build a glob pattern that matches exactly these paths, which must be on the same file system."""
    roots, relative_paths = zip(
        *[
            re.fullmatch(
                "([^:]+:(?://[^/]*)?)/(.*)", qualify_path(spark, path)
            ).groups()
            for path in paths
        ]
    )
    if len(set(roots)) > 1:
        raise ValueError(f"these paths lie on several file systems: {paths}")
    return (
        roots[0]
        + "/{"
        + ",".join(
            re.sub(r"[\\{},*?\[\]]", r"\\\g<0>", relative_path)
            for relative_path in relative_paths
        )
        + "}"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid a Py4J round trip per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or ``None`` if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_temp_folder(
    spark: SparkSession, parent: str
) -> tuple[str, Callable[[], None]]:
    """Create a temporary folder under ``parent`` that is deleted when the application exits.

    Returns its path and a cleanup callback that deletes the folder early.
    """
    folder = f"{parent.rstrip('/')}/growthmart-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create a new folder at {folder}")
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return folder, cleanup
