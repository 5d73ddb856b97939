"""Whole files on any store that the cluster shares, from inside a task."""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow import fs


def _place(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def writer(uri: str) -> pa.NativeFile:
    """A new file at `uri`, with the folders above it."""
    store, path = _place(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path)


def reader(uri: str) -> pa.NativeFile:
    """The bytes at `uri` as a stream."""
    store, path = _place(uri)
    return store.open_input_stream(path)
