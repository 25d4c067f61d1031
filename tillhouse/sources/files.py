"""File system helpers for the few operations that Spark's readers and writers don't support.

URIs must be fully qualified. Helpers that don't need a session also work on executors.
"""

import os
import posixpath
import re
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Return the fully qualified URI, using Spark's default file system if there is no scheme."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(os.fspath(path))
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem.makeQualified(hadoop_path).toString()


def escape_glob(uri: str) -> str:
    """Escape a URI for Spark's readers, which treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", uri)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a PyArrow file system and a path within it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def list_folder(folder: str) -> list[fs.FileInfo]:
    """List a folder non-recursively. Return an empty list if it doesn't exist."""
    filesystem, path = resolve_filesystem(folder)
    return filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))


def get_folder_size(folder: str) -> int:
    """Return the total size in bytes of the folder's files, excluding subfolders."""
    return sum(entry.size for entry in list_folder(folder) if entry.is_file)


def make_folder(folder: str) -> None:
    filesystem, path = resolve_filesystem(folder)
    filesystem.create_dir(path)


def exists(filesystem: fs.FileSystem, path: str) -> bool:
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def read_bytes(
    filesystem: fs.FileSystem, path: str, max_bytes: int | None = None
) -> bytes:
    with filesystem.open_input_stream(path, compression=None) as source:
        return source.read(max_bytes)


def write_bytes(filesystem: fs.FileSystem, path: str, content: bytes) -> None:
    """Write a file atomically, so readers never see partial content."""
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as sink:
        sink.write(content)
    filesystem.move(temp_path, path)


def create_new(spark: SparkSession, uri: str, content: bytes) -> bool:
    """Atomically create a file if it doesn't exist. Only one concurrent writer gets True.

    Requires a file system with atomic renames, which S3 doesn't support.
    """
    temp_uri = f"{posixpath.dirname(uri)}/.{uuid.uuid4().hex}.new"
    filesystem, path = resolve_filesystem(temp_uri)
    write_bytes(filesystem, path, content)
    try:
        if isinstance(filesystem, fs.LocalFileSystem):
            os.link(path, resolve_filesystem(uri)[1])
        else:
            rename(spark, temp_uri, uri)
    except FileExistsError:
        return False
    finally:
        if exists(filesystem, path):
            filesystem.delete_file(path)
    return True


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target exists. Must run on the driver."""
    source_path, target_path = map(
        spark._jvm.org.apache.hadoop.fs.Path, (source, target)
    )
    filesystem = source_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if filesystem.exists(target_path) or not filesystem.rename(
        source_path, target_path
    ):
        error_type = FileExistsError if filesystem.exists(target_path) else OSError
        raise error_type(f"can't move {source} to {target}")


def move(filesystem: fs.FileSystem, source: str, target: str) -> None:
    filesystem.create_dir(posixpath.dirname(target))
    filesystem.move(source, target)
