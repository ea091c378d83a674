"""Overwrite a directory safely, so that a failed build leaves the last successful one in place.

Each build is fully written to a staging path before it is published. There are two ways to publish:

- An *unversioned* directory is swapped in with two renames. Any tool can read it, but the path is briefly missing,
  and a reader that has already listed the old files must retry.
- A *versioned* directory keeps each build where it was written, and a commit record points to the current one. Readers
  get a consistent snapshot for the whole read, even on object stores. They locate it with ``resolve_current_build``.

Previous builds are retained in ``_replaced`` next to an unversioned directory, or ``_builds`` inside a versioned one.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import SparkSession

from millrace.sources import files
from millrace.sources.commit_log import LOG_FOLDER, CommitLog
from millrace.sources.files import StagingPath

BUILDS_FOLDER = "_builds"

_SPARK_OUTPUT_PATTERN = re.compile(r"part-\d|\w+=")


def replace_folder(
    spark: SparkSession,
    path: str,
    write: Callable[[str], None],
    versioned: bool = False,
) -> str:
    """Call ``write`` on a staging directory, publish it at ``path``, and return the location of the data files.

    The directory is versioned if requested, if it already is, or if its file system lacks atomic renames. When an
    unversioned directory becomes versioned, its files are archived so that other tools do not read stale data.
    """
    was_versioned = files.exists(spark, f"{path}/{BUILDS_FOLDER}")
    if not was_versioned:
        _check_replaceable(spark, path)
    if not (versioned or was_versioned) and files.supports_atomic_rename(spark, path):
        return _replace_unversioned(spark, files.qualify_path(spark, path), write)
    build = StagingPath(spark, f"{path}/{BUILDS_FOLDER}/")
    log = CommitLog(spark, path)
    with build.being_written():
        write(build.path)
    while not log.claim(log.last()[0] + 1, {"build": build.token}):
        continue
    for name in files.list_names(spark, path):
        files.set_aside(spark, f"{path}/{name}", f"{path}/{BUILDS_FOLDER}/plain")
    return build.path


def replace_subfolders(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` on a staging directory and swap each of its subdirectories into the unversioned ``path``.

    Replaced subdirectories are backed up, and others are unchanged. If a swap fails, earlier swaps are rolled back.
    """
    path = files.qualify_path(spark, path)
    if not files.exists(spark, path):
        _replace_unversioned(spark, path, write)
        return
    _check_replaceable(spark, path)
    staging, backup_path = _get_staging_and_backup_paths(spark, path)
    try:
        write(staging.path)
        with ExitStack() as rollback:
            for name in files.list_names(spark, staging.path):
                for source, target in ((path, backup_path), (staging.path, path)):
                    if files.exists(spark, f"{source}/{name}"):
                        files.move(spark, f"{source}/{name}", f"{target}/{name}")
                        rollback.callback(
                            files.move, spark, f"{target}/{name}", f"{source}/{name}"
                        )
            rollback.pop_all()
    finally:
        staging.discard()


def resolve_current_build(spark: SparkSession, path: str) -> str:
    """Return the directory of the current build, or ``path`` itself if it is unversioned."""
    build_id = CommitLog(spark, path).last()[1].get("build")
    return f"{path}/{BUILDS_FOLDER}/{build_id}" if build_id else path


def list_superseded_builds(spark: SparkSession, path: str) -> list[str]:
    """Return the previous builds of a versioned directory, oldest first, for a retention policy to expire."""
    return [
        f"{path}/{BUILDS_FOLDER}/{record['build']}"
        for record in CommitLog(spark, path).records()[:-1]
    ]


def _get_staging_and_backup_paths(
    spark: SparkSession, path: str
) -> tuple[StagingPath, str]:
    """Return the staging path for an unversioned directory's next build and the backup path for the replaced data."""
    parent, _, name = path.rpartition("/")
    return (
        StagingPath(spark, f"{parent}/_staging-"),
        f"{parent}/_replaced/{name}/{time.time_ns()}",
    )


def _replace_unversioned(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> str:
    staging, backup_path = _get_staging_and_backup_paths(spark, path)
    with staging.being_written() as staging_path:
        write(staging_path)
        if files.exists(spark, path):
            files.move(spark, path, backup_path)
        try:
            files.move(spark, staging_path, path)
        finally:
            if not files.exists(spark, path) and files.exists(spark, backup_path):
                files.move(spark, backup_path, path)
    return path


def _check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` unless ``path`` is absent or holds complete or partial output of a Spark write."""
    if not files.exists(spark, path):
        return
    if not files.is_file(spark, path) and not files.exists(
        spark, f"{path}/{LOG_FOLDER}"
    ):
        if files.exists(spark, f"{path}/_SUCCESS") or all(
            map(_SPARK_OUTPUT_PATTERN.match, files.list_names(spark, path))
        ):
            return
    raise FileExistsError(
        f"{path} is not the output of an earlier run, so it will not be replaced"
    )
