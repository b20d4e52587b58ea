"""Files that tasks write to the shared folder and read back, by whatever store it lies in.

A file's name is new for every attempt, and only the rows that a finished task
returns name it, so a repeated task leaves no half-written file in use.
"""

from __future__ import annotations

import re
import tempfile
from functools import lru_cache
from uuid import uuid4

import numpy as np
from pyarrow import fs


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI, also of the form `file:/path` that Hadoop gives."""
    return fs.FileSystem.from_uri(re.sub(r"^(\w+):/(?!/)", r"\1:///", uri))


def new_file(folder: str, ending: str) -> tuple[str, fs.FileSystem, str]:
    """URI, file system and path of a file in `folder` that does not exist yet."""
    uri = f"{folder}/{uuid4().hex}{ending}"
    store, path = located(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return uri, store, path


def save_array(folder: str, values: np.ndarray) -> str:
    uri, store, path = new_file(folder, f".{values.dtype.name}")
    with store.open_output_stream(path, compression=None) as out:
        out.write(np.ascontiguousarray(values).data)
    return uri


@lru_cache(maxsize=4096)
def mapped_array(uri: str) -> np.ndarray:
    """A saved array, memory-mapped, so that only the pages read take memory.

    A file that no local path reaches is copied to a temporary file that has no
    name and ends with the worker.
    """
    store, path = located(uri)
    kind = np.dtype(uri.rsplit(".", 1)[1])
    if not store.get_file_info(path).size:
        return np.empty(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    copy = tempfile.TemporaryFile()
    with store.open_input_stream(path, compression=None) as source:
        while part := source.read(1 << 24):
            copy.write(part)
    copy.flush()
    return np.memmap(copy, kind, "r")
