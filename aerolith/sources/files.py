"""File-system housekeeping for landing folders, through Hadoop's FileSystem API.

Only metadata operations run here (listing, renaming); file contents are
always read and written by Spark tasks.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Full paths of the plain files directly inside ``folder`` (none if it is missing)."""
    fs, path = _fs(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(str(s.getPath()) for s in fs.listStatus(path)
                  if s.isFile() and not s.getPath().getName().startswith((".", "_")))


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    fs, path = _fs(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(str(s.getPath()) for s in fs.listStatus(path) if s.isDirectory())


def ensure_dir(spark: SparkSession, folder: str) -> None:
    fs, path = _fs(spark, folder)
    fs.mkdirs(path)


def move_files(spark: SparkSession, paths: list[str], target_folder: str) -> list[str]:
    """Move files into ``target_folder`` keeping their names; returns the new paths."""
    ensure_dir(spark, target_folder)
    moved = []
    for src in paths:
        fs, source = _fs(spark, src)
        target = posixpath.join(target_folder, source.getName())
        _, target_path = _fs(spark, target)
        if not fs.rename(source, target_path):
            raise OSError(f"could not move {src} to {target}")
        moved.append(target)
    return moved


def file_name(path: str) -> str:
    return posixpath.basename(path.rstrip("/"))


def literal_path(path: str) -> str:
    """A path for Spark's readers that stands for the file of this name alone, not for a pattern."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename one file or folder (the target's parent folder is created)."""
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not rename {source} to {target}")


def rename_reused(spark: SparkSession, landing_dir: str, archive_dir: str) -> list[str]:
    """Give landed files whose name an archived file already has a name of their own.

    Loads know files by name: a stream would pass over them, and the archive has no room for them.
    The new name is ``<name>.again-<n>``, which also tells both deliveries apart in the curated table.
    """
    taken = {file_name(p) for p in list_files(spark, archive_dir)}
    renamed = []
    for path in list_files(spark, landing_dir):
        name, number = file_name(path), 1
        if name in taken:
            while f"{name}.again-{number}" in taken:
                number += 1
            renamed.append(f"{path}.again-{number}")
            rename(spark, path, renamed[-1])
    return renamed
