"""Records by hash in some five bytes each, as one array of bytes that can be memory-mapped."""

from __future__ import annotations

import numpy as np

#: Keys for each entry of the directory, about.
BUCKET = 16
#: Records that are rarer than so many others are listed apart.
COMMON = 255


def table_of(keys: np.ndarray, records: np.ndarray) -> np.ndarray:
    """A table of ascending 64-bit hashes and their records, for ``Table``.

    A directory leads from a hash's first bits to a bucket, which keeps the next 32 bits of each
    hash. So a hash that isn't in the table is taken for one that is about once in 300 million times.
    Equal records are stored once.
    """
    bits = max(1, (len(keys) // BUCKET).bit_length())
    directory = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    mixed = np.zeros(len(keys), np.uint64)
    for name in records.dtype.names:
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + records[name]
    _, first, place, n = np.unique(mixed, return_index=True, return_inverse=True, return_counts=True)
    by_count = np.argsort(-n)
    rank = np.empty(len(n), np.uint32)
    rank[by_count] = np.arange(len(n))
    code = rank[place]
    rare = np.flatnonzero(code >= COMMON)
    columns = [directory.astype("<u4"), (keys >> np.uint64(32 - bits)).astype("<u4"), rare.astype("<u4"),
               code[rare], records[first[by_count]], np.minimum(code, COMMON).astype("u1")]
    sizes = np.array([bits, len(keys), len(rare), len(n)], "<u4")
    return np.concatenate([np.ascontiguousarray(x).view("u1") for x in (sizes, *columns)])


class Table:
    """Finds records in the bytes that ``table_of`` made."""

    def __init__(self, data: np.ndarray, record: np.dtype):
        if not len(data):
            data = table_of(np.zeros(0, np.uint64), np.zeros(0, record))
        bits, n, rare, kinds = data[:16].view("<u4").tolist()
        self.bits, at, columns = bits, 16, []
        for dtype, size in (("<u4", (1 << bits) + 1), ("<u4", n), ("<u4", rare), ("<u4", rare), (record, kinds), ("u1", n)):
            end = at + size * np.dtype(dtype).itemsize
            columns.append(data[at:end].view(dtype))
            at = end
        self.directory, self.keys, self.rare, self.rare_codes, self.kinds, self.codes = columns

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The record of each key, all zero where there is none."""
        out = np.zeros(len(keys), self.kinds.dtype)
        if not len(self.keys):
            return out
        bucket = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        wanted = (keys >> np.uint64(32 - self.bits)).astype(np.uint32)
        low, end = self.directory[bucket].astype(np.int64), self.directory[bucket + 1].astype(np.int64)
        high, last = end, len(self.keys) - 1
        for _ in range(int((end - low).max(initial=0)).bit_length()):
            middle = (low + high) >> 1
            below = (self.keys[np.minimum(middle, last)] < wanted) & (low < high)
            low, high = np.where(below, middle + 1, low), np.where(below, high, middle)
        hit = np.flatnonzero((low < end) & (self.keys[np.minimum(low, last)] == wanted))
        place = low[hit]
        code = self.codes[place].astype(np.int64)
        apart = np.flatnonzero(code == COMMON)
        code[apart] = self.rare_codes[np.searchsorted(self.rare, place[apart])]
        out[hit] = self.kinds[code]
        return out
