"""Binary files that tasks write to and read from storage shared by all executors."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of ``uri``, as Spark or Arrow spell it (file, hdfs, s3, gs)."""
    uri = re.sub(r"^file:/+", "file:///", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


@contextmanager
def whole_file(uri: str) -> Iterator[NativeFile]:
    """Write a file that appears under its name only when complete.

    An attempt that dies leaves a file with a name of its own; attempts of the same
    task write the same bytes, so it does not matter which of them is last.
    """
    system, path = located(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    attempt = f"{path}.{uuid.uuid4().hex}.part"
    with system.open_output_stream(attempt, compression=None) as out:
        yield out
    system.move(attempt, path)
