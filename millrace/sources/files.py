"""File system utilities for directories and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

COMPRESSION = "zstd"

_RENAMING_SCHEMES = ("file", "hdfs", "viewfs", "webhdfs")


class FileEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    path: str
    is_file: bool
    modified_ms: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class StagingPath:
    """A unique path for uncommitted output. Only staged data is ever deleted, and only by the writer that staged it."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self.token = uuid.uuid4().hex[:16]
        self.path = prefix + self.token

    def discard(self, subdir: str = "") -> None:
        """Recursively delete the staging path, or only ``subdir`` if given."""
        fs, hadoop_path = locate(self._spark, f"{self.path}/{subdir}")
        fs.delete(hadoop_path, True)

    @contextmanager
    def being_written(self) -> Iterator[str]:
        """Yield the staging path and delete it if the ``with`` block raises."""
        try:
            yield self.path
        except BaseException:
            self.discard()
            raise


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that equivalent paths compare equal."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a directory, excluding those Spark treats as hidden, or ``[]`` if it is missing."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a directory non-recursively, including hidden and empty files. For a file, list only that file."""
    fs, hadoop_path = locate(spark, path)
    return sorted(
        FileEntry(
            status.getPath().toString(), status.isFile(), status.getModificationTime()
        )
        for status in fs.listStatus(hadoop_path)
    )


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Stream a file to a new path, which may be on another file system."""
    copy_args = (
        *locate(spark, source),
        *locate(spark, target),
        False,
        False,
        spark._jsc.hadoopConfiguration(),
    )
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(*copy_args)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = locate(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def supports_atomic_rename(spark: SparkSession, path: str) -> bool:
    """Return whether the file system renames directories atomically. Object stores copy them file by file."""
    return locate(spark, path)[0].getUri().getScheme() in _RENAMING_SCHEMES


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raises ``FileExistsError`` if ``target`` already exists."""
    fs, target_path = locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(locate(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def set_aside(spark: SparkSession, path: str, folder: str) -> None:
    """Archive a file or directory by moving it into ``folder``, so that readers no longer see it."""
    move(spark, path, f"{folder}/{path.rpartition('/')[2]}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file, such as a schema."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small file if it does not exist, and return whether it now contains ``text``.

    Only one concurrent writer succeeds. Uses a hard link locally, a rename on HDFS and a conditional PUT otherwise.
    """
    fs, hadoop_path = locate(spark, path)
    staging = StagingPath(spark, f"{path.rpartition('/')[0]}/.draft-")
    try:
        if not supports_atomic_rename(spark, path):
            builder = fs.createFile(hadoop_path).recursive().overwrite(False)
            stream = builder.opt(
                "fs.option.create.conditional.overwrite", "true"
            ).build()
            stream.write(text.encode())
            stream.close()
        else:
            write_text(spark, staging.path, text)
            if fs.getUri().getScheme() == "file":
                # Use a hard link, because a local rename would overwrite a concurrent writer's file.
                os.link(
                    *(
                        fs.pathToFile(locate(spark, name)[1]).getPath()
                        for name in (staging.path, path)
                    )
                )
            else:
                move(spark, staging.path, path)
    except (OSError, Py4JJavaError):
        if not fs.exists(hadoop_path):
            raise
        return read_text(spark, path) == text
    finally:
        staging.discard()
    return True
