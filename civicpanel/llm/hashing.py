"""64-bit hashes of many byte strings at once, with numpy.

A string's hash is the scrambled sum of its bytes' codes times powers of a
base, taken from running sums over the whole buffer, so the cost is a few
array passes whatever the number of strings.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
BYTE_CODES = np.random.default_rng(20_240_229).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Hashes of the byte runs data[begin:end]; equal runs have equal hashes."""
    room = 1 << max(16, len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _powers(_BASE, room)[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * _powers(_BASE_INVERSE, room)[begins])


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the n + 1 offsets of its texts (null: empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    start, end = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(texts.buffers()[2], np.uint8)[start:end] if end > start else np.zeros(0, np.uint8)
    return data, offsets - start


def string_hashes(texts: pa.Array) -> np.ndarray:
    """A hash of each string of an array."""
    data, offsets = text_buffer(texts)
    return span_hashes(data, offsets[:-1], offsets[1:])
