"""Cleaning of a corpus for language-model training, from raw documents to packed sequences.

Each stage takes the documents that the one before it left, as a table in the shared folder, so a lost
executor never costs more than the stage under way. A stage deletes the tables that it needed on its way. All
stages but the last return the same columns. A null text stays null, but where repeated passages are removed it
becomes an empty one; the classifier, the search for copies and the packing take it for empty, too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailbooks.llm import packing, quality
from retailbooks.llm.near_copies import near_copies
from retailbooks.llm.private_data import without_private_data
from retailbooks.llm.queries import vocabulary_path
from retailbooks.llm.repeats import without_repeats
from retailbooks.llm.stages import finished, stored
from retailbooks.llm.texts import read_table

#: Documents with a lower quality score are dropped.
LEAST_QUALITY = 0.3
#: Passages of so many words that stand in several places are removed, and those of 400 bytes with fewer words.
PASSAGE_WORDS = 51


def _boxed(docs: DataFrame) -> DataFrame:
    """doc_id and text, with all columns in one, where no name of theirs clashes with what an operator adds."""
    return docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "text")


def _with_text(boxed: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The columns of `docs` with a new text, and with its length where they hold one."""
    new = {"text": F.col(text), "n_chars": F.length(text)}
    return boxed.select(*((new[f.name].cast(f.dataType) if f.name in new else F.col(f"document.{f.name}")).alias(f.name) for f in docs.schema))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the table `labels` does not reject."""
    model = quality.fit(docs, read_table(spark, sf_dir, "labels"))
    return quality.score(_boxed(docs), model).where(F.col("score") >= LEAST_QUALITY).select("document.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the least doc_id, of each group of near copies; documents without words all stay."""
    return finished(spark, lambda: near_copies(_boxed(docs)).where("kept").select("document.*"))


def no_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of over 50 words, or of 400 bytes or more, that stand in several places. A text may become empty."""
    return finished(spark, lambda: _with_text(without_repeats(_boxed(docs), as_text=True, n_words=PASSAGE_WORDS), docs, "kept"))


def no_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the kind of personal data in brackets in place of the data."""
    return finished(spark, lambda: _with_text(without_private_data(_boxed(docs)), docs, "text"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, in pieces with their places in sequences of 4096 tokens."""
    sets = -(-docs.count() // packing.SET_ROWS) or 1
    return packing.pack(packing.token_pieces(docs.select("doc_id", "text"), vocabulary_path()), sets=sets)


STAGES = [
    ("quality classifier", good_quality),
    ("near copies", one_of_near_copies),
    ("repeated passages", no_repeated_passages),
    ("personal data", no_private_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of what all stages leave of the table `documents`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
