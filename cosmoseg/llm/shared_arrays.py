"""Numpy arrays in the folder that all workers share, written by tasks and memory-mapped."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
from pyarrow import fs


def write_array(path: str, array: np.ndarray) -> None:
    """Writes ``array`` under another name and renames it, so that a task may run again."""
    system, place = fs.FileSystem.from_uri(path)
    system.create_dir(place.rpartition("/")[0])
    part = f"{place}.{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        for at in range(0, len(array), 1 << 20):
            out.write(array[at:at + (1 << 20)].tobytes())
    system.move(part, place)


def map_array(path: str, dtype: np.dtype) -> np.ndarray:
    """The array at ``path``, mapped: pages are read as they are used and memory isn't held.

    Where the folder is no local or mounted one, a copy without a name on the worker's disk is
    mapped, which goes when the worker does.
    """
    system, place = fs.FileSystem.from_uri(path)
    if not system.get_file_info(place).size:
        return np.zeros(0, dtype)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(place, dtype, "r")
    with tempfile.TemporaryFile() as copy, system.open_input_stream(place) as source:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.memmap(copy, dtype, "r")
