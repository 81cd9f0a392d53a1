"""Secrets in texts, such as keys and access tokens, told from harmless strings by a random forest.

Long words of letters and digits are candidates: secrets, but also checksums, identifiers, placeholders and file
names. Findings that people have labelled teach a forest which is which, from five things: a candidate's length,
how its characters follow each other, how much of it dictionary words cover, the path of its text, and the words
beside it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailbooks.llm.stages import stored
from retailbooks.llm.texts import free_name, slices, with_row_key

#: What may be a secret.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
WORDS = re.compile(r"[^\W_]+")
#: Characters on each side of a candidate where the words beside it are looked for, and how many count.
BESIDE, WORDS_BEFORE, WORDS_AFTER = 80, 3, 1
#: Places that words beside candidates, and parts of paths, are hashed to.
WORD_PLACES, PATH_PLACES = 128, 32
#: Letters of a dictionary word that can cover a part of a candidate.
SHORT_WORD, LONG_WORD = 4, 12
#: Labelled findings that the forest is trained on at most, chosen by a hash of their text.
SAMPLE_ROWS = 20_000
TREES, DEPTH = 40, 10

CLASSES = np.zeros(256, np.int64)
for _place, _characters in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789")):
    CLASSES[list(_characters.encode())] = _place + 1

FOUND = "candidates array<struct<start:long,end:long,features:array<float>>>"


@lru_cache(maxsize=2)
def dictionary(path: str) -> tuple[frozenset[str], np.ndarray]:
    """Whole words of a vocabulary file, and for each pair of letters how usual it is in them (log of its share in a row)."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    ending = model["end_of_word_suffix"]
    known = (w.removesuffix(ending) for w in model["vocab"] if w.endswith(ending))
    words = frozenset(w for w in known if SHORT_WORD <= len(w) <= LONG_WORD and w.isascii() and w.isalpha())
    pairs = np.ones((26, 26))
    for word in words:
        letters = np.frombuffer(word.lower().encode(), np.uint8) - 97
        np.add.at(pairs, (letters[:-1], letters[1:]), 1)
    return words, np.log(pairs / pairs.sum(axis=1, keepdims=True))


def covered(candidate: str, words: frozenset[str]) -> float:
    """The share of a string that dictionary words cover, each the longest that begins where the last ended or later."""
    lower, at, total = candidate.lower(), 0, 0
    while at <= len(lower) - SHORT_WORD:
        size = next((n for n in range(min(LONG_WORD, len(lower) - at), SHORT_WORD - 1, -1) if lower[at : at + n] in words), 0)
        total += size
        at += size or 1
    return total / max(1, len(lower))


def features(text: str, start: int, end: int, path: str | None, vocabulary: str) -> np.ndarray:
    """The numbers that the forest decides by, for the characters from `start` to `end` of a text."""
    words, usual = dictionary(vocabulary)
    own = text[start:end]
    data = np.frombuffer(own.encode(), np.uint8)
    kinds = CLASSES[data]
    letters = np.frombuffer(own.lower().encode(), np.uint8).astype(np.int64) - 97
    both = (kinds[:-1] % 3 > 0) & (kinds[1:] % 3 > 0)
    pairs = usual[letters[:-1][both], letters[1:][both]]
    changes = np.bincount(kinds[:-1] * 4 + kinds[1:], minlength=16) / max(1, len(data) - 1)
    shape = [np.log2(1 + len(data)), len(np.unique(data)) / max(1, min(len(data), 64)), pairs.mean() if len(pairs) else 0.0, covered(own, words)]
    places = np.zeros(WORD_PLACES + PATH_PLACES, np.float32)
    beside = WORDS.findall(text[max(0, start - BESIDE) : start])[-WORDS_BEFORE:] + WORDS.findall(text[end : end + BESIDE])[:WORDS_AFTER]
    for word in beside:
        places[crc32(word.lower().encode()) % WORD_PLACES] = 1
    for part in WORDS.findall(path or ""):
        places[WORD_PLACES + crc32(part.lower().encode()) % PATH_PLACES] = 1
    return np.r_[shape, changes, places].astype(np.float32)


def fit(findings: DataFrame, vocabulary: str, sample_rows: int = SAMPLE_ROWS) -> RandomForestClassificationModel:
    """Train on at most `sample_rows` labelled findings.

    findings: text, path, start and end (in characters), secret (1 or 0; rows with null are left out). `vocabulary`
    is the path of a public vocabulary file, which serves as a dictionary; it must be the same on every machine.
    Findings of both kinds are needed. Rows alike count as often as they occur.
    """
    rows = findings.where("secret in (0, 1) and text is not null").select("text", "path", "start", "end", F.col("secret").cast("double").alias("label"))
    rows = rows.orderBy(F.xxhash64("text", "start"), "text", "start", "end", "path", "label").limit(sample_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [features(r["text"], r["start"], r["end"], r["path"], vocabulary).tolist() for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(own, pa.list_(pa.float32()))], names=["label", "numbers"])

    known = stored(rows.mapInArrow(run, "label double, numbers array<float>"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, featureSubsetStrategy="0.3")
    return forest.fit(known.select("label", array_to_vector("numbers").alias("features")))


def secrets(docs: DataFrame, model: RandomForestClassificationModel, vocabulary: str, text: str = "text", path: str | None = None, threshold: float = 0.5) -> DataFrame:
    """Every row without its text, with n_candidates and secrets: start, end (in characters) and score of each, by start.

    `path` names a column with the path or source of each text, if there is one. Texts are scanned whole. Null and
    empty texts, and texts without long words, have no candidates. Rows alike are rows of their own. Columns already
    called like the new ones are replaced.
    """
    docs = docs.drop("n_candidates", "secrets")
    key = free_name(docs, "row_key")
    rows = with_row_key(docs, key).select(
        F.struct(*(c for c in docs.columns if c != text)).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"),
        (F.col(path).cast("string") if path else F.lit(None).cast("string")).alias("path"))
    out = StructType([rows.schema["row"], rows.schema["key"], *StructType.fromDDL(FOUND).fields])
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("features", pa.list_(pa.float32()))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = []
            for own, where in zip(batch.column("text").to_pylist(), batch.column("path").to_pylist(), strict=True):
                spans = [m.span() for m in CANDIDATE.finditer(own or "")]
                found.append([{"start": a, "end": b, "features": features(own, a, b, where, vocabulary).tolist()} for a, b in spans])
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("key"), pa.array(found, kind)], names=out.names)

    read = stored(rows.mapInArrow(run, out))
    single = read.select("key", F.explode("candidates").alias("c")).select("key", "c.start", "c.end", array_to_vector("c.features").alias("features"))
    scored = model.transform(single).select("key", F.struct("start", "end", vector_to_array("probability")[1].alias("score")).alias("secret"))
    sure = scored.where(F.col("secret.score") >= threshold).groupBy("key").agg(F.array_sort(F.collect_list("secret")).alias("secrets"))
    none = F.array().cast("array<struct<start:long,end:long,score:double>>")
    joined = read.select("row", "key", F.size("candidates").cast("long").alias("n_candidates")).join(sure, "key", "left")
    return joined.select("row.*", "n_candidates", F.coalesce("secrets", none).alias("secrets"))
