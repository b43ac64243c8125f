"""Hashes of substrings and of word sequences, for whole Arrow arrays at once.

Each byte's code is weighed with a power of an odd base and summed up from the
left, modulo 2**64. The hash of any substring is then one difference, shifted
back by the inverse power, so equal substrings have equal hashes wherever they
stand."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulseline.llm.batches import joined_bytes

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256).astype(np.uint64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
SHORT_TABLE = 1 << 19


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers, at least one; short tables are made once."""
    return short_table(base)[: max(count, 1)] if count <= SHORT_TABLE else table(base, count)


@cache
def short_table(base: int) -> np.ndarray:
    return table(base, SHORT_TABLE)


def table(base: int, count: int) -> np.ndarray:
    out = np.ones(max(count, 1), np.uint64)
    done, step = 1, base
    while done < count:  # doubles the table with each turn
        more = min(done, count - done)
        out[done : done + more] = out[:more] * np.uint64(step)
        done, step = done + more, step * step % (1 << 64)
    return out


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers, one to one."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class Substrings:
    """Hashes of any [start, end) of ``data``."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(CODES[data] * powers(BASE, len(data))[: len(data)], out=self.sums[1:])
        self.back = powers(INVERSE, len(data) + 1)

    def each(self, width: int) -> np.ndarray:
        """A number for each string of ``width`` bytes, whose upper half is spread
        well enough to pick the smallest."""
        return (self.sums[width:] - self.sums[:-width]) * self.back[: len(self.sums) - width]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word shingles.
    Words are runs of other than ASCII white space, with A-Z in lower case. A
    shorter text has one shingle, the whole of it; one without words has none."""
    data, offsets = joined_bytes(pc.binary_join_element_wise(pc.fill_null(texts, ""), "\n", ""))
    data = LOWER[data]
    inside = np.concatenate([[False], ~SPACE[data], [False]])
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(inside[:-1] & ~inside[1:])
    words = Substrings(data).hashes(starts, ends)
    weights = powers(INVERSE, width + 1)[1:]
    joined = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        joined += words[k : k + len(joined)] * weights[k]
    joined = mixed(joined).view(np.int64)
    bounds = np.searchsorted(starts, offsets)
    out = []
    for first, last in zip(bounds, bounds[1:]):
        if last - first >= width:
            out.append(np.unique(joined[first : last - width + 1]))
        else:
            whole = np.sum(words[first:last] * weights[: last - first] + np.uint64(last - first), dtype=np.uint64, keepdims=True)
            out.append(mixed(whole).view(np.int64) if last > first else np.zeros(0, np.int64))
    return out
