"""Python tasks hold a bounded part of their rows at once, however large a partition is. All texts are made up here."""

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from retailbooks.llm import repeats
from retailbooks.llm.rolling import flat
from retailbooks.llm.stages import stored
from retailbooks.llm.texts import slices

MB = 1 << 20


def test_rows_of_a_stored_table_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)]), pa.array([batch.nbytes])], names=["n", "size"])

    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    texts = spark.range(0, 9000, 1, 1).select(F.repeat(F.lit("word "), 200).alias("text"))
    n, most = stored(texts.mapInArrow(sizes, "n long, size long")).agg(F.sum("n"), F.max("size")).first()
    assert n == 9000 and most < 3 * MB
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before


def test_anchors_of_many_texts_take_little_memory():
    batch = pa.RecordBatch.from_arrays([pa.array([f"{i} " + "some words of a text " * 50 for i in range(4000)])], names=["text"])
    tracemalloc.start()
    try:
        n = 0
        for part in slices(iter([batch]), "text"):
            repeats.anchors(*flat(part.column("text")), 400)
            n += len(part)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n == 4000 and most < 100 * MB, most / MB
