"""Sorted arrays too large for one machine's memory, kept as files that workers map.

An array is cut into shards by ranges of its keys. Tasks write the shards to
the cluster's shared folder; a worker maps a shard when it first needs it, so
only the pages that it touches take memory. Where the folder is no mounted
file system, the worker copies the shard to its own disk for as long as it runs.
"""

from __future__ import annotations

import tempfile

import numpy as np
from pyarrow import fs


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_array(uri: str, array: np.ndarray) -> None:
    """Write one shard. A repeated task writes the same bytes again."""
    store, path = _store(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    with store.open_output_stream(path) as file:
        file.write(np.ascontiguousarray(array).tobytes())


def map_array(uri: str, dtype: str) -> np.ndarray:
    store, path = _store(uri)
    if store.get_file_info(path).size == 0:
        return np.zeros(0, dtype=dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r")
    copy = tempfile.TemporaryFile()
    with store.open_input_stream(path) as file:
        while block := file.read(1 << 24):
            copy.write(block)
    copy.flush()
    return np.memmap(copy, dtype=dtype, mode="r")


def packed(sorted_keys: np.ndarray) -> bytes:
    """Differences of sorted keys, byte by byte of all of them, which compresses well."""
    steps = np.diff(sorted_keys.astype("<u8"), prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T.copy().view("<u8")[:, 0], dtype=np.uint64)


def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's counts."""
    if not keys:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    every, number = np.concatenate(keys), np.concatenate(counts).astype(np.int64)
    order = np.argsort(every, kind="stable")
    every, number = every[order], number[order]
    first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))[: len(every)]
    return every[first], np.add.reduceat(number, first) if len(first) else number
