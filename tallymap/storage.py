"""File system access that works the same on the driver and on executors.

A location is a URI (``s3a://``, ``gs://``, ``hdfs://``, ``file:``) or a plain path on a mounted file system. On a
cluster, jobs write to a mounted file system only if an explicit ``file:`` scheme marks it as shared.

Files are accessed through Arrow. On file systems that only Spark can open, such as ``viewfs://``, the driver falls
back to the Hadoop API to find tables and read their metadata.
"""

import os
import posixpath
import re
import shutil
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark import TaskContext
from pyspark.errors import PySparkRuntimeError
from pyspark.sql import SparkSession

_SCHEME = re.compile(r"[a-z][a-z0-9+.-]*:/")
# Cache file system clients: connecting to remote storage is slow, and a task may write thousands of files.
_FILESYSTEM_CACHE: dict[str, tuple[fs.FileSystem, str]] = {}


def has_scheme(location: str | os.PathLike) -> bool:
    return bool(_SCHEME.match(os.fspath(location)))


def uri(location: str | os.PathLike, *segments: str) -> str:
    """Join ``location`` and ``segments`` into a URI with an explicit scheme, so Spark and Arrow resolve it alike."""
    location = os.fspath(location)
    if not has_scheme(location):
        location = f"file:{os.path.abspath(location)}"
    return "/".join([re.sub(r"^file:/+", "file:/", location).rstrip("/"), *segments])


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for ``location`` and the path within it."""
    location = uri(location)
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", location, re.DOTALL
    ).groups()
    base_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
    if base_uri not in _FILESYSTEM_CACHE:
        _FILESYSTEM_CACHE[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, root = _FILESYSTEM_CACHE[base_uri]
    return filesystem, root.rstrip("/") + path


def is_within(location: str, folder: str) -> bool:
    """Return whether ``location`` is ``folder`` or a path under it."""
    return f"{uri(location)}/".startswith(f"{uri(folder)}/")


def exists(location: str) -> bool:
    return _file_type(location) != fs.FileType.NotFound


def is_folder(location: str) -> bool:
    return _file_type(location) == fs.FileType.Directory


def list_folder(folder: str) -> dict[str, fs.FileInfo]:
    """Return the entries of ``folder`` keyed by name, or an empty dict if it does not exist."""
    if hadoop_fallback := _resolve_hadoop_fallback(folder):
        filesystem, path = hadoop_fallback
        entries = map(
            _file_info, filesystem.listStatus(path) if filesystem.exists(path) else []
        )
    else:
        filesystem, path = resolve(folder)
        entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return {entry.base_name: entry for entry in entries}


def read_text(location: str, n_bytes: int | None = None) -> str:
    if hadoop_fallback := _resolve_hadoop_fallback(location):
        filesystem, path = hadoop_fallback
        with closing(filesystem.open(path)) as stream:
            return (
                stream.readAllBytes() if n_bytes is None else stream.readNBytes(n_bytes)
            ).decode()
    filesystem, path = resolve(location)
    with filesystem.open_input_file(path) as stream:
        return stream.read(n_bytes).decode()


def write_text(location: str, text: str) -> None:
    with replacing(location) as stream:
        stream.write(text.encode())


def copy(source: str, target: str) -> None:
    filesystem, path = resolve(source)
    with filesystem.open_input_stream(
        path, compression=None
    ) as input_stream, replacing(target) as output_stream:
        shutil.copyfileobj(input_stream, output_stream)


@contextmanager
def replacing(location: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a hidden temporary file that is moved to ``location`` on success.

    The temporary file name includes the task attempt number, so concurrent attempts do not collide and a rerun
    overwrites the file left by a killed run.
    """
    filesystem, path = resolve(location)
    folder, name = posixpath.split(path)
    task_context = TaskContext.get()
    temp_path = (
        f"{folder}/.{name}.{task_context.attemptNumber() if task_context else 0}.draft"
    )
    filesystem.create_dir(folder)
    stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
        filesystem.move(temp_path, path)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise


def _resolve_hadoop_fallback(location: str) -> tuple[JavaObject, JavaObject] | None:
    """Return the session's Hadoop file system and path if Arrow cannot open ``location``, otherwise None."""
    try:
        resolve(location)
    except (OSError, pa.ArrowException):
        # Without an active session (e.g. on an executor), re-raise the Arrow error.
        with suppress(PySparkRuntimeError):
            spark = SparkSession.active()
            path = spark._jvm.org.apache.hadoop.fs.Path(uri(location))
            return (
                path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
                path,
            )
        raise
    return None


def _file_type(location: str) -> fs.FileType:
    if hadoop_fallback := _resolve_hadoop_fallback(location):
        filesystem, path = hadoop_fallback
        return (
            _file_info(filesystem.getFileStatus(path)).type
            if filesystem.exists(path)
            else fs.FileType.NotFound
        )
    filesystem, path = resolve(location)
    return filesystem.get_file_info(path).type


def _file_info(status: JavaObject) -> fs.FileInfo:
    file_type, size = (
        (fs.FileType.Directory, None)
        if status.isDirectory()
        else (fs.FileType.File, status.getLen())
    )
    return fs.FileInfo(
        status.getPath().toString(),
        file_type,
        size=size,
        mtime_ns=status.getModificationTime() * 10**6,
    )
