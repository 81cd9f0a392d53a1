"""A stored index of long passages, for a corpus that grows by batches.

The index is a logarithmic family of levels. Each batch of documents becomes a level: its texts, and a sparse
suffix array with one entry for each anchor, in the order of the anchors' k-grams. The batch is scanned against the
arrays of all levels for passages of its own that stand elsewhere, so earlier documents are not searched again.
Levels of like size then merge, which keeps their number at about log n and writes each document as often.

A list of levels is written last, as one file. A job that ends before leaves the index as it was and can run again.
Levels that have merged are no longer read; their folders stay until the owner of the index removes them.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from retailbooks.llm.repeats import CODE, anchored, covered_by_repeats, cut, keyed, shared_anchors
from retailbooks.llm.stages import finished, stored
from retailbooks.storage import stored_table

LEVEL = "version long, place int, folder string, n_docs long, next_key long, length int, n_words int"


def levels(spark: SparkSession, index: str) -> list[Row]:
    """The levels of the index in the folder `index`, the oldest and largest first; none where nothing is stored yet."""
    listed = stored_table(spark, f"{index}/levels")
    if listed is None:
        return []
    return listed.where(F.col("version") == listed.agg(F.max("version")).scalar()).orderBy("place").collect()


def _read(spark: SparkSession, folders: list[str], part: str) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, (spark.read.parquet(f"{folder}/{part}") for folder in folders))


def _write_level(index: str, texts: DataFrame, anchors: DataFrame) -> str:
    folder = f"{index}/level-{uuid.uuid4().hex}"
    texts.write.option("compression", "zstd").parquet(f"{folder}/texts")
    anchors.repartitionByRange("gram").sortWithinPartitions("gram").write.option("compression", "zstd").parquet(f"{folder}/anchors")
    return folder


def add_documents(docs: DataFrame, index: str, length: int = 400, text: str = "text", as_text: bool = False, n_words: int = 0) -> DataFrame:
    """Add documents to the index in the folder `index`; returns them as `without_repeats` does.

    Removed is each byte in a passage of `length` bytes, or of `n_words` words, that also begins anywhere else in
    these documents or in those added before. Documents added before are not returned again. The index keeps whole
    texts, so what is removed here is still found in later batches. Both lengths are those of the first batch; others
    raise a ValueError. Null and empty texts, rows alike and columns with the names of new ones are treated as there;
    an empty batch changes nothing. Batches must be added one after the other.
    """
    spark, coded_length = docs.sparkSession, n_words * CODE
    known = levels(spark, index)
    if known and (known[0].length, known[0].n_words) != (length, n_words):
        raise ValueError(f"the index holds passages of {known[0].length} bytes and {known[0].n_words} words")
    first = known[-1].next_key if known else 0
    rows = stored(keyed(docs, text).withColumn("key", F.col("key") + first))
    n_docs, last = rows.agg(F.count("*"), F.max("key")).first()
    texts = rows.select("key", "text")
    if n_docs:
        own = _write_level(index, texts, anchored(texts, length, coded_length))
        folders = [level.folder for level in known]

        def covered() -> DataFrame:
            anchors = _read(spark, [own], "anchors")
            every, everywhere = anchors, texts
            if folders:
                every = anchors.unionByName(_read(spark, folders, "anchors").join(anchors.select("gram").distinct(), "gram", "leftsemi"))
                everywhere = texts.unionByName(_read(spark, folders, "texts"))
            shared = finished(spark, lambda: shared_anchors(stored(every)))
            return covered_by_repeats(everywhere, shared, length, coded_length).where(F.col("key") >= first)

        result = cut(rows, finished(spark, covered), as_text)
        _list_levels(spark, index, known, [(level.folder, level.n_docs) for level in known] + [(own, n_docs)], last + 1, length, n_words)
        return result
    return cut(rows, spark.createDataFrame([], "key long, covered array<struct<start:long,end:long,by_word:boolean>>"), as_text)


def _list_levels(spark: SparkSession, index: str, known: list[Row], now: list[tuple[str, int]], next_key: int, length: int, n_words: int) -> None:
    """Merge the last levels while they are of like size, and write down which levels there are."""
    merged = []
    while len(now) > 1 and now[-2][1] < 2 * sum(n for _, n in [*merged, now[-1]]):
        merged.append(now.pop())
    if merged:
        merged.append(now.pop())
        folders = [folder for folder, _ in merged]
        now.append((_write_level(index, _read(spark, folders, "texts"), _read(spark, folders, "anchors")), sum(n for _, n in merged)))
    version = known[0].version + 1 if known else 0
    listed = [(version, place, folder, n, next_key, length, n_words) for place, (folder, n) in enumerate(now)]
    spark.createDataFrame(listed, LEVEL).coalesce(1).write.mode("append").parquet(f"{index}/levels")
