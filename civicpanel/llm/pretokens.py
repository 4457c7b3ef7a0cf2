"""Byte-level BPE over the distinct words of texts.

Such tokenizers never merge across a space that stands between two other
characters, so a text may be cut before each of these spaces. The pieces
repeat a lot; each distinct piece is encoded once and then looked up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"  # Arrow's \s holds ASCII only
_UNCUT_SPACE = f"{_SPACE} | {_SPACE}|^ | $"
_CUT = re.compile(r" (?<=\S )(?=\S)")
MOST_REMEMBERED = 1_200_000
LONGEST_REMEMBERED = 100


def pieces(texts: list[str]) -> pa.ListArray:
    """Cut each text where no token can cross.

    A piece that follows another stands without the space before it; the
    first one has a space put before it, so that equal strings are equal pieces.
    """
    column = pa.array(texts, pa.string())
    if pc.any(pc.match_substring_regex(column, _UNCUT_SPACE)).as_py():
        cut = pa.array([_CUT.split(t) for t in texts], pa.list_(pa.string()))
    else:
        cut = pc.split_pattern(column, " ")
    found, first = cut.flatten(), np.zeros(len(cut.values), bool)
    first[cut.offsets.to_numpy()[:-1]] = True
    first = pa.array(first)
    spaced = pc.binary_replace_slice(found.filter(first), 0, 0, " ")
    return pa.ListArray.from_arrays(cut.offsets, pc.replace_with_mask(found, first, spaced))


def piece_text(piece: str) -> str:
    """The part of the text that a piece stands for."""
    return piece[1:] if piece.startswith(" ") else f" {piece}"


class PieceEncoder:
    """Encodes texts to little-endian 32-bit token ids, remembering recent pieces.

    ``encode_pieces`` gets distinct parts of texts and returns each one's ids as
    bytes. When the memory holds more than ``MOST_REMEMBERED`` pieces, only those
    of the last texts stay, which the frequent ones are among. Long pieces are
    skipped. This changes the speed, never the ids.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], Iterable[bytes]]):
        self.encode_pieces = encode_pieces
        self.known, self.known_ids = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text; a null has the ids of an empty text."""
        found = self.look_up([t or "" for t in texts]).to_pylist() if texts else []
        pa.default_memory_pool().release_unused()  # Arrow would keep what the arrays on the way took
        return found

    def look_up(self, texts: list[str]) -> pa.LargeBinaryArray:
        """Token ids of each text, after encoding the pieces that are not remembered."""
        cut = pieces(texts)
        coded = cut.values.dictionary_encode()
        used = coded.dictionary
        at = pc.index_in(used, self.known).fill_null(-1).to_numpy().astype(np.int64)
        is_new = at < 0
        new = used.filter(pa.array(is_new))
        parts = [piece_text(x) for x in new.to_numpy(zero_copy_only=False)]
        at[is_new] = len(self.known) + np.arange(len(parts))
        self.known = pa.concat_arrays([self.known, new])
        self.known_ids = pa.concat_arrays([self.known_ids, pa.array(list(self.encode_pieces(parts)), pa.large_binary())])
        ids = self.known_ids.take(pa.array(at[coded.indices.to_numpy()]))
        self.forget(at)
        # The ids of a text's pieces lie next to each other, so its ids begin where those of its first piece do.
        starts = np.frombuffer(ids.buffers()[1], np.int64)[cut.offsets.to_numpy()]
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(texts), [None, pa.py_buffer(starts), ids.buffers()[2]])

    def forget(self, used: np.ndarray) -> None:
        """Drop long pieces and, when there are too many, all but the ``used`` ones."""
        keep = pc.less_equal(pc.binary_length(self.known), LONGEST_REMEMBERED).to_numpy(zero_copy_only=False)
        if keep.sum() > MOST_REMEMBERED:
            keep &= np.bincount(used, minlength=len(keep)) > 0
        if not keep.all():
            self.known, self.known_ids = self.known.filter(pa.array(keep)), self.known_ids.filter(pa.array(keep))
