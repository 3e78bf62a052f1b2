"""File operations that work on every file system Spark can read."""

import re
import uuid
from collections.abc import Callable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto a folder path."""
    return "/".join([str(folder).rstrip("/"), *parts])


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_entry_names(spark: SparkSession, folder: str) -> set[str]:
    """Return the exact names of a folder's entries, or an empty set if the folder does not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return set()
    return {status.getPath().getName() for status in file_system.listStatus(path)}


def get_mtime_and_size(spark: SparkSession, location: str) -> tuple[int, int] | None:
    """Return a file or folder's modification time and size for change detection, or None if it is missing."""
    file_system, path = _get_fs_and_path(spark, location)
    if not file_system.exists(path):
        return None
    status = file_system.getFileStatus(path)
    return status.getModificationTime(), status.getLen()


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of a file or folder in bytes, or 0 if it is missing."""
    file_system, path = _get_fs_and_path(spark, location)
    return (
        file_system.getContentSummary(path).getLength()
        if file_system.exists(path)
        else 0
    )


def read_bytes(spark: SparkSession, file: str, offset: int, length: int) -> bytes:
    """Read `length` bytes starting at `offset`, or fewer if the end of the file is reached."""
    file_system, path = _get_fs_and_path(spark, file)
    with closing(file_system.open(path)) as stream:
        stream.seek(offset)
        return bytes(stream.readNBytes(length))


def touch(spark: SparkSession, file: str) -> None:
    """Create an empty file and any missing parent folders, unless the file already exists."""
    file_system, path = _get_fs_and_path(spark, file)
    file_system.createNewFile(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within its file system, creating the target's parent folder if needed."""
    file_system, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def create_temp_folder(
    spark: SparkSession, parent: str
) -> tuple[str, Callable[[], None]]:
    """Create a uniquely named folder that is deleted when the application exits.

    Return its path and a cleanup function that deletes it early.
    """
    folder = join_path(parent, f"step-{uuid.uuid4().hex}")
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)

    def cleanup() -> None:
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)

    return folder, cleanup


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
