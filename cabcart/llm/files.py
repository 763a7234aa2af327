"""Direct binary file I/O from tasks, in a directory shared by all executors.

The directory can be a mounted path or a URI for any filesystem Arrow supports, such as HDFS or S3.
Each task attempt writes to a unique file name, then either returns that name in a row that Spark
commits or renames the finished file, so failed or retried tasks cannot corrupt the output.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


@contextmanager
def new_file(
    folder: str, prefix: str, suffix: str
) -> Iterator[tuple[str, pa.NativeFile]]:
    """Create a uniquely named file in ``folder`` and yield its name and output stream."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    name = f"{prefix}-{uuid.uuid4().hex}{suffix}"
    with filesystem.open_output_stream(f"{path}/{name}", compression=None) as stream:
        yield name, stream


def write_atomically(folder: str, name: str, content: bytes) -> None:
    """Write to a temporary file, then rename it. All task attempts must write the same content."""
    with new_file(folder, f".{name}", ".part") as (temp_name, stream):
        stream.write(content)
    filesystem, path = _resolve_filesystem(folder)
    filesystem.move(f"{path}/{temp_name}", f"{path}/{name}")


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random access. Mounted paths are memory-mapped for zero-copy reads."""
    filesystem, path = _resolve_filesystem(folder)
    return filesystem.open_input_file(f"{path}/{name}")


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith(("file:", "/")):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", folder)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))
