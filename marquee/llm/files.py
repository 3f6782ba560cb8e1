"""Whole files in shared storage, written and read by tasks.

Spark has no sink for binary formats, so tasks open the files themselves, through the file system
that a folder's address names (a mounted folder, HDFS, S3 or Google storage). Every attempt of a
task writes under a name of its own and reports it in its output rows: files of lost or repeated
attempts are never read.
"""

from __future__ import annotations

import re
import uuid
from typing import BinaryIO

from pyarrow import fs


def file_system(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address such as hdfs://host/folder, and the path in it."""
    address = re.sub(r"^s3[an]://", "s3://", address)
    address = re.sub(r"^file:/+", "/", address)
    if address.startswith("/"):
        return fs.LocalFileSystem(), address
    return fs.FileSystem.from_uri(address)


def create(folder: str, name: str) -> tuple[str, BinaryIO]:
    """A new file in the folder (made if missing): its address and the open stream."""
    address = f"{folder.rstrip('/')}/{uuid.uuid4().hex}-{name}"
    system, path = file_system(address)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return address, system.open_output_stream(path, compression=None)


def read_bytes(address: str, offset: int = 0, length: int | None = None) -> bytes:
    system, path = file_system(address)
    with system.open_input_file(path) as file:
        file.seek(offset)
        return file.read() if length is None else file.read(length)


def open_stream(address: str) -> BinaryIO:
    system, path = file_system(address)
    return system.open_input_stream(path, compression=None)
