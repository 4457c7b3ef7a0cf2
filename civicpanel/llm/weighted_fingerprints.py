"""Fingerprints of texts whose agreement estimates how alike the texts are.

A text is a set of words weighted by how often they occur (A-Z lower-cased).
The likeness of two texts is the generalised Jaccard similarity: the sum of
each word's smaller weight divided by the sum of its larger one.

Consistent weighted sampling picks one (word, level) pair per sample, so that
two texts pick the same pair with a probability equal to their likeness. For
each word and sample, two gamma variates and a uniform one are fixed by a hash
of the word. With them a word of weight w has the level
floor(ln(w) / r + b) and the value ln(c) - r * (level - b + 1), and the pair of
the smallest value is picked. A fingerprint holds 16 bits of each picked pair
as hexadecimal text; the share of equal samples estimates the likeness with a
standard error of at most 0.05.

Equal texts have equal fingerprints. Null texts count as empty ones, and all
texts without words are alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from civicpanel.llm.columns import let
from civicpanel.llm.hashing import mix
from civicpanel.llm.shingles import word_hashes

SAMPLES = 100
TEXTS_AT_ONCE = 4_000_000
_DIGITS = 4


def gamma_quantiles(n: int) -> np.ndarray:
    """n equally likely values of a gamma variate of shape 2 and scale 1, ascending."""
    share, x = (np.arange(n) + 0.5) / n, np.full(n, 2.0)
    low, high = np.zeros(n), np.full(n, 60.0)
    for _ in range(60):  # halves the interval in which the distribution function reaches the share
        below = 1 - (1 + x) * np.exp(-x) < share
        low, high = np.where(below, x, low), np.where(below, high, x)
        x = (low + high) / 2
    return x


_GAMMA = gamma_quantiles(1 << 16).astype(np.float32)
_LOG_GAMMA = np.log(_GAMMA)


def sampled_pairs(words: np.ndarray, log_weights: np.ndarray, sample: int) -> np.ndarray:
    """For each weighted word, the value of its pair (upper 32 bits, in order) and the pair's hash (lower 32)."""
    drawn = mix(words + np.uint64(sample * 0xD6E8FEB86659FD93 % 2**64))
    r = _GAMMA[drawn & np.uint64(0xFFFF)]
    b = (drawn >> np.uint64(32)).astype(np.float32) * np.float32(2**-32)
    level = np.floor(log_weights / r + b)
    value = _LOG_GAMMA[drawn >> np.uint64(16) & np.uint64(0xFFFF)] - r * (level - b + 1)
    bits = value.view(np.int32)
    ordered = (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64)  # whole numbers in the order of the values
    pair = (drawn + level.astype(np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return ordered << 32 | (pair >> np.uint64(32)).view(np.int64)


def fingerprints_of(texts: pa.Array, samples: int = SAMPLES) -> list[str]:
    """The fingerprint of each text."""
    hashes, starts = word_hashes(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    first = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])])[:len(text)])
    weights = np.diff(np.append(first, len(text))).astype(np.uint64)
    words, text = hashes[first], text[first]
    # Texts share most of their weighted words, so each is sampled once.
    _, one, term = np.unique(mix(words + mix(weights)), return_index=True, return_inverse=True)
    filled, begins = np.unique(text, return_index=True)
    words, log_weights = words[one], np.log(weights[one]).astype(np.float32)
    picked = np.zeros((len(texts), samples), ">u2")
    for sample in range(samples) if len(filled) else ():
        picked[filled, sample] = np.minimum.reduceat(sampled_pairs(words, log_weights, sample)[term], begins) >> 16 & 0xFFFF
    digits, size = picked.tobytes().hex(), samples * _DIGITS
    return [digits[i * size:(i + 1) * size] for i in range(len(texts))]


def fingerprints(*texts: Column) -> Column:
    """An array with the fingerprint of each of the given texts; equal texts are sampled once."""

    @F.arrow_udf("array<string>")
    def sign(*columns: pa.Array) -> pa.Array:
        rows, size, out, begin = len(columns[0]), sum(c.nbytes for c in columns), [], 0
        step = max(1, rows * TEXTS_AT_ONCE // max(size, 1))
        while begin < rows:
            known = pa.concat_arrays([c.slice(begin, step).fill_null("") for c in columns]).dictionary_encode()
            signed = pa.array(fingerprints_of(known.dictionary)).take(known.indices)
            some = len(signed) // len(columns)
            order = np.arange(len(signed)).reshape(len(columns), some).T.ravel()
            out.append(pa.ListArray.from_arrays(np.arange(some + 1, dtype=np.int32) * len(columns), signed.take(pa.array(order))))
            begin += step
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.string()))

    return sign(*texts)


def likeness(one: Column, other: Column) -> Column:
    """The share of equal samples in two fingerprints; null if either is."""
    parts = lambda c: F.regexp_extract_all(c, F.lit("." * _DIGITS), F.lit(0))
    return let(F.zip_with(parts(one), parts(other), lambda a, b: a == b), lambda same: F.size(F.filter(same, lambda x: x)) / F.size(same))
