"""Packing of documents into token sequences of fixed length, by the sum of squares.

A document's piece goes to the open sequence, or a new one, after which the squared counts of open
sequences per remaining gap add up to the least. That keeps many different gaps open, so that most
pieces find one that they fill exactly. The longest pieces come first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructType

from retailbooks.llm.bpe import word_bpe
from retailbooks.llm.texts import free_name, slices

#: Pieces that are packed together. Each such set leaves about one sequence that isn't full.
SET_ROWS = 8192


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1, text: str = "text") -> DataFrame:
    """The token ids of every document, followed by `end_id`, cut into pieces of at most `capacity`.

    One row for each piece, with the document's other columns and piece (from 0), start (ids of the
    document before it), length and ids (binary: unsigned 32-bit numbers, lowest byte first). Null and
    empty texts give one piece that holds only the end. Columns that already have one of these names are replaced.
    """
    added = StructType().add("piece", IntegerType()).add("start", LongType()).add("length", LongType()).add("ids", BinaryType())
    keep = [c for c in docs.columns if c.lower() not in {text.lower(), *added.names}]
    out = StructType([*docs.select(keep).schema.fields, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_bpe(vocabulary)
        for batch in slices(batches, text):
            flat, starts = encoder.encode(batch.column(text).to_pylist())
            flat = np.insert(flat, starts[1:], end_id).astype("<u4")
            sizes = np.diff(starts) + 1
            counts = -(-sizes // capacity)
            owner = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = piece * capacity
            length = np.minimum(sizes[owner] - start, capacity)
            offsets = np.r_[0, np.cumsum(length * 4)].astype(np.int32)
            ids = pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])
            own = [batch.column(c).take(pa.array(owner)) for c in keep]
            yield pa.RecordBatch.from_arrays([*own, pa.array(piece, pa.int32()), pa.array(start), pa.array(length), ids], names=out.names)

    return docs.select(*keep, text).mapInArrow(run, out)


class SquaresPacker:
    """Places pieces one by one; holds only the open sequences."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.sequences = capacity, 0
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset of a piece."""
        after = 2 * self.counts[: self.capacity - length + 1] + 1
        after[0] = 0
        # What the sum of squares grows by for each gap that is long enough; the last is a new sequence.
        growth = after - 2 * self.counts[length:] + 1
        growth[:-1][self.counts[length:-1] == 0] = np.iinfo(np.int64).max
        growth[-1] = after[-1]
        gap = int(growth.argmin()) + length
        if gap == self.capacity:
            sequence = self.sequences
            self.sequences += 1
        else:
            sequence = self.open[gap].pop()
            self.counts[gap] -= 1
        if gap > length:
            self.open[gap - length].append(sequence)
            self.counts[gap - length] += 1
        return sequence, self.capacity - gap


def pack(pieces: DataFrame, capacity: int = 4096, length: str = "length", sets: int | None = None) -> DataFrame:
    """Every row with its sequence_id and its offset there; offsets of a sequence follow each other without gaps.

    Rows are dealt at random into `sets` that are packed side by side, one for each SET_ROWS rows by
    default. Lengths must lie between 1 and `capacity`. Columns that are already called sequence_id or offset are replaced.
    """
    rows = pieces.drop("sequence_id", "offset")
    sets = sets or -(-rows.count() // SET_ROWS) or 1
    own = free_name(rows, "packing_set")
    order = [c for c, kind in rows.dtypes if not kind.startswith("map") and c != length]
    dealt = rows.withColumn(own, F.pmod(F.xxhash64(*order), F.lit(sets))).repartition(sets, own).drop(own)
    out = StructType([*rows.schema.fields]).add("sequence_id", LongType()).add("offset", LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first = SquaresPacker(capacity), TaskContext.get().partitionId() << 33
        for batch in batches:
            places = np.array([packer.place(n) for n in batch.column(length).to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places[:, 0] + first), pa.array(places[:, 1].copy())], names=out.names)

    return dealt.sortWithinPartitions(F.desc(length), *order).mapInArrow(run, out)
