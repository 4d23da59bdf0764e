"""Words of texts as 64-bit hashes, many texts at a time, for code that runs inside Spark tasks.

Letters A-Z count as a-z, and a word is a run without ASCII white space.
A word's hash is a polynomial in its bytes, so all words of a batch come
from one running sum over the batch, without a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_FACTOR = 0x9E3779B97F4A7C15
_CHUNK = 1 << 16

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
_VALUE[65:91] = _VALUE[97:123]


def _powers(factor: int, size: int) -> np.ndarray:
    out = np.full(size, factor % 2**64, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


# Powers of the factor and of its inverse; made at first use, so that they don't travel with every task.
_tables = [np.zeros(0, np.uint64)] * 2


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; another seed gives an independent order."""
    x = x + np.uint64(seed * 0xD1342543DE82EF95 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hashes(raw: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in ``raw``, and where the texts that ``cuts`` separate begin among them."""
    if len(raw) > len(_tables[0]):
        _tables[:] = _powers(_FACTOR, 2 * len(raw)), _powers(pow(_FACTOR, -1, 2**64), 2 * len(raw))
    solid = np.zeros(len(raw) + 2, bool)
    np.logical_not(_SPACE[raw], out=solid[1:-1])
    first, last = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    inner = cuts[(cuts > 0) & (cuts < len(raw))]
    first[inner] = solid[1:-1][inner]
    last[inner - 1] = solid[1:-1][inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_VALUE[raw] * _tables[0][:len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _tables[1][starts]), np.searchsorted(starts, cuts)


def _long_text(raw: np.ndarray) -> np.ndarray:
    """Hashes of the words of one text, piece by piece; pieces end at white space."""
    parts, at = [], 0
    while at < len(raw):
        end = min(at + _CHUNK, len(raw))
        while end < len(raw) and not _SPACE[raw[end]]:
            end += 1
        parts.append(_hashes(raw[at:end], np.array([0, end - at]))[0])
        at = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each binary value its words' hashes, in order; a null value has none."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + _CHUNK, "right")) - 1)
        raw = data[offsets[i]:offsets[j]]
        if len(raw) > _CHUNK:
            yield _long_text(raw)
        else:
            found, at = _hashes(raw, offsets[i:j + 1] - offsets[i])
            for k in range(j - i):
                yield found[at[k]:at[k + 1]]
        i = j


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words; of the whole sequence when it is shorter, and none without words."""
    size = len(words)
    if size == 0:
        return words
    n = min(n, size)
    out = words[:size - n + 1]
    for i in range(1, n):
        out = out * np.uint64(_FACTOR) + words[i:size - n + 1 + i]
    return out


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values
