"""I/O for custom file formats that tasks read and write directly on shared cluster storage.

Tasks open the files through PyArrow, which takes its credentials from the executor environment, not from the session.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem

from fleetlake.sources.files import SharedPath

# Supported Hadoop URI schemes, mapped to their PyArrow equivalents.
_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


def _to_arrow_uri(uri: str) -> str:
    scheme, _, rest = uri.partition(":")
    if scheme not in _SCHEMES:
        raise ValueError(
            f"tasks cannot open {uri}; its scheme must be one of {sorted(_SCHEMES)}"
        )
    return f"{_SCHEMES[scheme]}:{rest}"


def to_qualified_uri(path: SharedPath) -> str:
    """Return the fully qualified URI, so tasks do not depend on the session's default file system.

    Raises ValueError before any task starts if the scheme is unsupported.
    """
    return _to_arrow_uri(
        path.file_system.makeQualified(path.hadoop_path).toUri().toASCIIString()
    )


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system for a URI and the path within it."""
    return FileSystem.from_uri(_to_arrow_uri(uri))


def create_folder(folder: SharedPath) -> str:
    """Create an output folder and return its URI. Raises FileExistsError if the folder is not empty."""
    if folder.children():
        raise FileExistsError(f"{folder} is not empty")
    folder.file_system.mkdirs(folder.hadoop_path)
    return to_qualified_uri(folder)


@contextmanager
def published(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `uri` on success.

    A task that fails midway leaves no partial output visible to readers, and a retry overwrites the output of the
    earlier attempt.
    """
    file_system, path = resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_stream(uri: str) -> pa.NativeFile:
    """Open a file for sequential reads, inferring compression from its extension."""
    file_system, path = resolve_filesystem(uri)
    return file_system.open_input_stream(path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = resolve_filesystem(uri)
    return file_system.open_input_file(path)
