"""Binary files written by executors to shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a local path or a ``file:``, ``hdfs:`` or object-store address."""
    if "://" not in uri and uri.startswith("file:"):
        uri = "file://" + uri[len("file:") :]
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def replaced(uri: str) -> Iterator[BinaryIO]:
    """Write a file that appears under its name only when complete.

    A task that runs again after a lost executor replaces the file with the
    same content.
    """
    store, path = located(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(part) as out:
        yield out
    store.move(part, path)
