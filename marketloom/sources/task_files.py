"""Files that tasks read and write themselves, through Arrow's file systems."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system and path for an absolute Hadoop path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for reading from any position."""
    filesystem, folder = resolve_filesystem(folder_uri)
    return filesystem.open_input_file(f"{folder}/{name}")


@contextmanager
def create_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write under a private name first, so that a lost or doubled task leaves no torn file."""
    filesystem, folder = resolve_filesystem(folder_uri)
    draft = f"{folder}/.{uuid.uuid4().hex}.draft"
    try:
        with filesystem.open_output_stream(
            draft, compression=None, buffer_size=2**20
        ) as stream:
            yield stream
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(draft)
        raise
    filesystem.move(draft, f"{folder}/{name}")
