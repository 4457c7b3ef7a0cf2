"""Sets of word shingles of whole Arrow batches, hashed with numpy.

Words are maximal runs of characters other than space and U+0009 to U+000D,
after lower-casing A-Z. A document's set holds the 64-bit hashes of its
distinct runs of ``width`` consecutive words; with fewer words, its whole
word sequence is the one shingle. Texts without words and nulls have an
empty set. Two different shingles share a hash about once in 10^19 pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from civicpanel.llm.hashing import BYTE_CODES, mix, span_hashes, text_buffer

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CASELESS = BYTE_CODES.copy()
_CASELESS[65:91] = _CASELESS[97:123]


def word_hashes(texts: pa.Array, between: np.ndarray = _SPACE, codes: np.ndarray = _CASELESS) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the n + 1 offsets of the texts' words.

    ``between`` tells for each byte value whether it separates words; the space
    must. Bytes of equal ``codes`` count as equal.
    """
    data, offsets = text_buffer(texts)
    # A space is put between texts so that no word runs from one into the next.
    spaced = np.insert(data, offsets[1:-1], 32) if len(offsets) > 2 else data
    offsets = offsets + np.clip(np.arange(len(offsets)), 0, max(0, len(offsets) - 2))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], between[spaced], [True]]).astype(np.int8)))
    begins, ends = edges[::2], edges[1::2]
    return span_hashes(spaced, begins, ends, codes), np.searchsorted(begins, offsets)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' distinct shingles, each text's in ascending order, and the n + 1 offsets of the texts."""
    words, starts = word_hashes(texts)
    lengths = np.diff(starts)
    runs = np.zeros(len(words), np.uint64)
    for i in range(width):  # a run that starts too late for ``width`` words of its text takes those left
        there = np.arange(len(words)) + i < np.repeat(starts[1:], lengths)
        runs = np.where(there, mix(runs + np.roll(words, -i) + np.uint64(1)), runs)
    place = np.arange(len(words)) - np.repeat(starts[:-1], lengths)
    whole = (place == 0) | (place <= np.repeat(lengths, lengths) - width)
    text = np.repeat(np.arange(len(lengths)), lengths)[whole]
    runs = runs[whole]
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    return runs[first], np.searchsorted(text[first], np.arange(len(lengths) + 1))
