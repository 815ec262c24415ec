"""Canonical, length-limited Huffman codes for token ids, with decoding in parallel lanes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LONGEST = 16
#: The place in the bit stream is kept for every so many ids, so decoding can start at each.
LANE = 64


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """The bits for each id that make the whole shortest, none above ``longest``; 0: not used.

    Package-merge: ids and pairs of earlier packages are merged ``longest`` times by weight; how
    often an id lies among the lightest 2n-2 of each round is its length.
    """
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    weights, packages, rounds = counts[used], np.empty(0, np.int64), []
    for _ in range(longest):
        both = np.concatenate([weights, packages])
        order = np.argsort(both, kind="stable")
        rounds.append(order < len(used))
        packages = both[order][:len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for single in reversed(rounds):
        ids = int(single[:take].sum())
        lengths[used[:ids]] += 1
        take = 2 * (take - ids)
    return lengths


class Code(NamedTuple):
    """Canonical code: among ids sorted by length and value, each code follows the last."""

    lengths: np.ndarray
    codes: np.ndarray
    decoded: np.ndarray  # by the next LONGEST bits: the id ...
    taken: np.ndarray  # ... and how many of the bits it takes

    @classmethod
    def of(cls, lengths: np.ndarray) -> Code:
        used = np.flatnonzero(lengths)
        used = used[np.lexsort((used, lengths[used]))]
        room = np.int64(1) << (LONGEST - lengths[used].astype(np.int64))
        starts = np.concatenate([[0], np.cumsum(room)[:-1]]) if len(used) else room
        codes = np.zeros(len(lengths), np.int64)
        codes[used] = starts >> (LONGEST - lengths[used].astype(np.int64))
        decoded, taken = np.zeros(1 << LONGEST, np.uint32), np.ones(1 << LONGEST, np.uint8)
        decoded[:room.sum()] = np.repeat(used, room)
        taken[:room.sum()] = np.repeat(lengths[used], room)
        return cls(lengths, codes, decoded, taken)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The bits of ``ids`` and the bits taken by every ``LANE`` of them."""
        size = self.lengths[ids].astype(np.int64)
        left = (self.codes << (LONGEST - self.lengths.astype(np.int64))).astype(">u2")[ids]
        bits = np.unpackbits(left.view(np.uint8)).reshape(-1, LONGEST)[np.arange(LONGEST) < size[:, None]]
        lanes = np.add.reduceat(size, np.arange(0, len(ids), LANE)) if len(ids) else size
        return np.packbits(bits).tobytes(), lanes.astype("<u2").tobytes()

    def decode(self, bits: bytes, lanes: bytes, n: int) -> np.ndarray:
        """The ``n`` ids; all lanes advance together, one table look-up for each id."""
        data = np.frombuffer(bits + b"\0\0\0", np.uint8).astype(np.uint32)
        ahead = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
        size = np.frombuffer(lanes, "<u2").astype(np.int64)
        at = np.cumsum(size) - size
        out = np.zeros((LANE, len(size)), np.uint32)
        for k in range(LANE):
            live = len(size) if k < (n - 1) % LANE + 1 else len(size) - 1
            place = at[:live]
            look = (ahead[place >> 3] >> (8 - (place & 7)).astype(np.uint32)) & 0xFFFF
            out[k, :live] = self.decoded[look]
            at[:live] += self.taken[look]
        return out.T.reshape(-1)[:n]
