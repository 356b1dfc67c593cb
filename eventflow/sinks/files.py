"""File-system access for folders the jobs create themselves (local, HDFS, S3...)."""

from __future__ import annotations

import uuid

from pyspark import SparkContext


def filesystem(uri: str):
    """A ``pyarrow.fs`` file system and the path inside it for a folder URI or path."""
    from pyarrow import fs

    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def _hadoop(uri: str):
    """Spark's own file system for a path, and the path in full; on the driver only."""
    context = SparkContext.getOrCreate()
    path = context._jvm.org.apache.hadoop.fs.Path(uri)
    files = path.getFileSystem(context._jsc.hadoopConfiguration())
    return files, files.makeQualified(path)


def qualified(uri: str) -> str:
    """The path with its scheme, as Spark resolves it: without one it is on the default file system."""
    return _hadoop(uri)[1].toString()


def make_folder(uri: str) -> None:
    """Create a folder and those above it, where they are missing."""
    files, path = _hadoop(uri)
    files.mkdirs(path)


def remove_own_folder(uri: str) -> None:
    """Delete a folder that the calling job created in the same run."""
    files, path = _hadoop(uri)
    files.delete(path, True)


def file_names(folder: str) -> list[str]:
    """Names of the files in a folder; none if it does not exist."""
    files, path = _hadoop(folder)
    return [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []


def create_text(uri: str, text: str) -> bool:
    """Create a text file that appears with its whole content; false if there is one already."""
    files, path = _hadoop(uri)
    _, draft = _hadoop(f"{uri}.{uuid.uuid4().hex}")
    stream = files.create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not files.exists(path) and files.rename(draft, path):
        return True
    files.delete(draft, False)
    return False


def read_text(uri: str) -> str:
    files, path = _hadoop(uri)
    stream = files.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
