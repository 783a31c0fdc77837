"""Files in the shared store, written and read inside tasks.

Spark has no writer for raw byte formats, so tasks open these files themselves
through Arrow's file systems: local and mounted folders, HDFS and S3.  A file
appears under its name only when it is complete, so a task that is lost or
runs twice leaves no half-written file."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs


def store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``folder``, and the folder's path in it."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[NativeFile]:
    """Write ``name`` in ``folder``; it replaces an earlier try's file."""
    files, path = store(folder)
    files.create_dir(path, recursive=True)
    unfinished = f"{path}/.{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(unfinished) as out:
        yield out
    files.move(unfinished, f"{path}/{name}")


def read_file(folder: str, name: str) -> NativeFile:
    """Open ``name`` in ``folder`` for random reads."""
    files, path = store(folder)
    return files.open_input_file(f"{path}/{name}")
