"""Cutting Arrow batches of documents into pieces of bounded text size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

TEXT_BYTES = 2_000_000


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text",
                  most_bytes: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in batches whose ``column`` holds about ``most_bytes`` at most.

    A longer text comes alone and whole. This bounds the Python memory of
    work on texts whatever the row count of Spark's batches.
    """
    for batch in batches:
        begin, held = 0, 0
        for row, size in enumerate(pc.binary_length(batch.column(column)).fill_null(0).to_pylist()):
            if held and held + size > most_bytes:
                yield batch.slice(begin, row - begin)
                begin, held = row, 0
            held += size
        if begin < len(batch):
            yield batch.slice(begin)
