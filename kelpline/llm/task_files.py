"""File I/O on shared storage for Spark tasks.

Each task attempt writes to a unique file name and reports that name in its output rows. Spark keeps the
output of only one attempt, so files from failed or duplicate attempts are never read.
"""

import posixpath
import re
import uuid

import pyarrow as pa
from pyarrow import fs


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def unique_file_name(subfolder: str, suffix: str) -> str:
    """Generate a relative file name that is unique across task attempts."""
    return f"{subfolder}/{uuid.uuid4().hex}{suffix}"


def create_file(folder: str, name: str) -> pa.NativeFile:
    """Open a new file for writing."""
    filesystem, path = _resolve_uri(f"{folder}/{name}")
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for range reads."""
    filesystem, path = _resolve_uri(f"{folder}/{name}")
    return filesystem.open_input_file(path)


def memory_map_file(folder: str, name: str) -> pa.NativeFile:
    """Memory-map a local file, falling back to regular reads on remote filesystems."""
    filesystem, path = _resolve_uri(f"{folder}/{name}")
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )
