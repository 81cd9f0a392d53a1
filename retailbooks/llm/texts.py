"""Helpers shared by the text operators: table reading, row keys and Arrow batches cut to a bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text that a Python task works on at once; a single longer text is taken alone.
#: Hashes of every place in a text take up to a hundred times its size meanwhile.
SLICE_BYTES = 1 << 19


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(df: DataFrame, wanted: str) -> str:
    """`wanted`, or a variant of it that no column of `df` has, whatever its case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Record batches whose texts, or lists of numbers, hold at most SLICE_BYTES, or one row."""
    for batch in batches:
        values = batch.column(column)
        lists = pa.types.is_list(values.type)
        sizes = (pc.multiply(pc.list_value_length(values), 8) if lists else pc.binary_length(values)).fill_null(0).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if i > start and total + size > SLICE_BYTES:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < len(sizes):
            yield batch.slice(start)


def map_texts(
    df: DataFrame, text: str, added: StructType, work: Callable[[pa.Array], list[pa.Array]], keep: list[str] | None = None
) -> DataFrame:
    """The columns `keep` (default: all but the text) of every row with what `work` makes of the texts, in Arrow batches."""
    kept = [c for c in df.columns if c != text] if keep is None else keep
    out = StructType([*df.select(kept).schema.fields, *added.fields])
    names = out.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            own = [part.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*own, *work(part.column(text))], names=names)

    return df.select(*dict.fromkeys([*kept, text])).mapInArrow(run, out)


def with_row_key(df: DataFrame, name: str) -> DataFrame:
    """A number for every row, also for rows alike. It follows the order of the input files, so a task that runs again gives the same."""
    return df.withColumn(name, F.monotonically_increasing_id())
