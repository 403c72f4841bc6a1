"""Sort suffixes, and compare them."""

from __future__ import annotations

from functools import cached_property

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class HashedText:
    """Bytes with a polynomial hash of every prefix, from which any substring's hash follows."""

    def __init__(self, text: bytes | np.ndarray):
        self.bytes = np.frombuffer(text, np.uint8) if isinstance(text, bytes) else text

    @cached_property
    def shift(self) -> np.ndarray:
        return _powers(_BASE, len(self.bytes) + 1)

    @cached_property
    def prefix(self) -> np.ndarray:
        terms = (self.bytes + np.uint64(1)) * _powers(_INVERSE, len(self.bytes))
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def hashes(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash of the substring of this length at every start."""
        return (self.prefix[starts + length] - self.prefix[starts]) * self.shift[starts]


def sort_suffixes(text: HashedText, starts: np.ndarray, group: np.ndarray, limit: np.ndarray | int) -> np.ndarray:
    """Order of ``starts`` within each group by the ``limit`` bytes that follow them.

    ``group`` is ascending.  A suffix sorts before all longer ones that begin with it.
    """
    whole = text.bytes.tobytes()
    ends = (starts + limit).tolist()
    suffixes = [g.to_bytes(8, "big") + whole[a:b] for g, a, b in zip(group.tolist(), starts.tolist(), ends, strict=True)]
    return np.array(sorted(range(len(suffixes)), key=suffixes.__getitem__), np.int64)


def common_lengths(text: HashedText, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many bytes the texts at ``a`` and ``b`` share from their start on, up to each pair's ``limit``."""
    width = int(limit.max(initial=0)) + 1
    windows = np.lib.stride_tricks.sliding_window_view(np.append(text.bytes, np.zeros(width, np.uint8)), width)
    common = limit.copy()
    for i in range(0, len(a), 2_048):
        part = slice(i, i + 2_048)
        differ = windows[a[part]] != windows[b[part]]
        differ[:, -1] = True
        common[part] = np.minimum(limit[part], differ.argmax(axis=1))
    return common
