"""The records of CSV files whose quoted text may hold line breaks, without reading a file in one task.

Spark reads each file in blocks of lines. Whether a block begins inside quoted
text follows from all blocks before it, so a first scan notes for each block how
it ends if it begins outside and if it begins inside such text. A second scan
joins the lines of each record. Records that cross blocks are put together apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_QUOTED = r'(?:[^"]|"")*'
_AFTER_QUOTE = r'(?:[^",][^,]*)?'
_OPENS = rf'(?:(?:"{_QUOTED}"{_AFTER_QUOTE}|[^",][^,]*)?,)*"{_QUOTED}$'  # quotes inside unquoted text are plain characters
OPEN_IF_CLOSED = f"^{_OPENS}"
OPEN_IF_OPEN = f'^{_QUOTED}(?:$|"{_AFTER_QUOTE},{_OPENS})'
BLOCK = ["file", "block"]


def open_after(lines: pa.Array, is_open: bool) -> np.ndarray:
    """Whether each line ends inside quoted text; ``is_open``: the first one begins there."""
    if_closed, if_open = (pc.match_substring_regex(lines, x).to_numpy(zero_copy_only=False)
                          for x in (OPEN_IF_CLOSED, OPEN_IF_OPEN))
    # Most lines keep or turn the state; the others fix it whatever it was.
    turns = np.concatenate([[0], np.cumsum(if_closed & ~if_open)])
    fixed = np.maximum.accumulate(np.where(if_closed == if_open, np.arange(1, len(lines) + 1), 0))
    return np.concatenate([[is_open], if_closed])[fixed] ^ ((turns[1:] - turns[fixed]) % 2 == 1)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Rows of one block each, and whether a new block begins there."""
    last = None
    for batch in batches:
        files, blocks = batch.column("file"), batch.column("block").to_numpy()
        changes = pc.not_equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False) | (blocks[1:] != blocks[:-1])
        cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                block = files[a].as_py(), int(blocks[a])
                yield block != last, batch.slice(a, b - a)
                last = block


def _block_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = None
    for is_new, rows in _stretches(batches):
        if is_new:
            if block:
                yield pa.RecordBatch.from_pylist([block])
            block = {"file": rows["file"][0].as_py(), "block": rows["block"][0].as_py(), "if_closed": False, "if_open": True}
        for start in ("if_closed", "if_open"):
            block[start] = bool(open_after(rows["line"], block[start])[-1])
    if block:
        yield pa.RecordBatch.from_pylist([block])


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records; ``part`` is 0 for whole ones, 1 for the rest of one begun before the block, 2 for one that goes on after it."""
    file, block, held, part, first = None, None, [], 0, False

    def batch_of(records: pa.Array, parts: np.ndarray) -> pa.RecordBatch:
        nonlocal first
        header = np.zeros(len(records), bool)
        if first and len(filled := np.flatnonzero(pc.binary_length(records).to_numpy())):
            header[filled[0]], first = True, False
        return pa.record_batch([pa.array([file] * len(records), pa.string()), pa.array([block] * len(records), pa.int64()),
                                pa.array(parts, pa.int32()), pa.array(header), records],
                               ["file", "block", "part", "header", "record"])

    for is_new, rows in _stretches(batches):
        if is_new:
            if held:
                yield batch_of(pa.array(["\n".join(held)]), np.array([part or 2]))
            file, block, held = rows["file"][0].as_py(), rows["block"][0].as_py(), []
            is_open, first = rows["is_open"][0].as_py(), block == 0
            part = int(is_open)
        lines, after = rows["line"], open_after(rows["line"], is_open)
        is_open, ends = bool(after[-1]), np.flatnonzero(~after) + 1
        if len(ends):
            offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
            records = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")
            if held:
                records = pa.concat_arrays([pa.array(["\n".join([*held, records[0].as_py()])]), records[1:]])
            yield batch_of(records, np.concatenate([[part], np.zeros(len(records) - 1, int)]))
            held, part, lines = [], 0, lines[int(ends[-1]):]
        held += lines.to_pylist()
    if held:
        yield batch_of(pa.array(["\n".join(held)]), np.array([part or 2]))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ``record``, its text with any line breaks, and ``header``, true for the first of each file."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"))
    until, before = (Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    turns = F.sum((F.col("if_closed") & ~F.col("if_open")).cast("int"))
    fixed = F.last(F.when(F.col("if_closed") == F.col("if_open"), F.struct("if_closed", "turns")), ignorenulls=True)
    blocks = lines.mapInArrow(_block_ends, "file string, block bigint, if_closed boolean, if_open boolean") \
        .withColumn("turns", turns.over(until)).withColumns({"fixed": fixed.over(before), "turned": turns.over(before)}) \
        .withColumn("is_open", F.coalesce("fixed.if_closed", F.lit(False)) != (
            (F.coalesce("turned", F.lit(0)) - F.coalesce("fixed.turns", F.lit(0))) % 2 == 1)) \
        .withColumn("cut", F.col("is_open") | F.when(F.col("is_open"), F.col("if_open")).otherwise(F.col("if_closed")))

    def joined(some: DataFrame) -> DataFrame:
        return lines.join(F.broadcast(some.select(*BLOCK, "is_open")), BLOCK).select(*BLOCK, "line", "is_open").mapInArrow(
            _join_lines, "file string, block bigint, part int, header boolean, record string")

    parts = joined(blocks.where("cut")).where("part > 0").withColumn(
        "number", F.sum((F.col("part") == 2).cast("int")).over(Window.partitionBy("file").orderBy("block", "part")))
    crossing = parts.groupBy("file", "number").agg(
        F.max("header").alias("header"), F.sort_array(F.collect_list(F.struct("block", "part", "record"))).alias("parts"))
    return joined(blocks).where("part = 0").select("record", "header").unionByName(
        crossing.select(F.array_join("parts.record", "\n").alias("record"), "header"))
