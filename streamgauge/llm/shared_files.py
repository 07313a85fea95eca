"""Binary files on shared storage, as tasks read and write them."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs

# Hadoop's names for file systems that Arrow knows under another.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_file(uri: str) -> pa.NativeFile:
    """Open the file for reading at any offset."""
    file_system, path = _resolve(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write under a hidden name, and give the file its own only when it is whole.

    A lost task leaves nothing that readers list, and a repeated one replaces its earlier file.
    """
    file_system, path = _resolve(uri)
    folder, name = posixpath.split(path)
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        draft, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(draft, path)


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, host, path, _, _ = urlsplit(uri)
    in_ascii = quote(path, safe="/%")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}{in_ascii}"
    )
