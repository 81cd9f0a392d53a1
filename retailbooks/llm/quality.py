"""Quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader updates.

A word counts as itself, in lower case, and by its form: runs of small letters, capitals and digits
become one sign each, other signs stay, and a word equal to the one before it is marked. N-grams are
taken over the forms, so that layout, shouting, symbol noise and repetition show in texts whose words
were never seen. A feature's value is its share of the text's words, so a score is one sparse dot product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from retailbooks.llm.rolling import LOWER, SPACE, Rolling, flat, mix, words
from retailbooks.llm.texts import free_name, map_texts

BITS = 18
#: Labelled documents that the model is fitted on at most, chosen by a hash of their id.
SAMPLE_ROWS = 8_000
EPOCHS = 3
SCALE = 20.0

#: The form of each byte: a small letter or part of a longer character, a capital, a digit, or itself.
FORMS = np.array(
    [ord("a") if chr(b).islower() or b > 127 else ord("A") if 65 <= b <= 90 else ord("0") if 48 <= b <= 57 else b for b in range(256)], np.uint8
)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers, one row for each kind and a column for each word, and where each text's words start."""
    data, starts = flat(texts)
    begins, ends = words(data)
    word = Rolling(LOWER[data]).between(begins, ends)
    forms = FORMS[data]
    new = np.diff(forms, prepend=0) != 0
    new[begins] = True
    new &= ~SPACE[data]
    place = np.r_[0, np.cumsum(new)]
    form = Rolling(forms[new]).between(place[begins], place[ends])
    owner = np.searchsorted(begins, starts)
    first = np.zeros(len(begins) + 1, bool)
    first[owner] = True
    before = np.where(first[:-1], np.uint64(0), np.roll(word, 1))
    form = mix(form + (before == word))
    one = np.where(first[:-1], np.uint64(1), np.roll(form, 1))
    two = np.where(first[:-1], np.uint64(2), np.roll(one, 1))
    kinds = [word, form, mix(form * np.uint64(3) + one), mix(form * np.uint64(5) + one * np.uint64(3) + two)]
    return np.stack([(k >> np.uint64(64 - BITS)).astype(np.int64) for k in kinds]), owner


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of good quality for each text; a text without words has only the bias."""
        numbers, owner = features(texts)
        sums = np.r_[0.0, np.cumsum(self.weights[numbers].sum(axis=0))]
        total = (sums[owner[1:]] - sums[owner[:-1]]) / np.maximum(1, np.diff(owner))
        return 1 / (1 + np.exp(-np.clip(SCALE * total + self.bias, -30, 30)))


def train(texts: pa.Array, good: np.ndarray, alpha: float = 0.3, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> QualityModel:
    """Fit on a bounded number of texts, one update for each text and epoch.

    alpha and beta set the step of each weight, which shrinks as its gradients add up; l1 keeps
    weights of rare n-grams at zero, l2 keeps the others small. The last weight is the bias.
    """
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    rows = []
    for i in range(0, len(texts), 256):
        numbers, owner = features(texts.slice(i, 256))
        for a, b in zip(owner[:-1], owner[1:], strict=True):
            found, counts = np.unique(numbers[:, a:b], return_counts=True)
            rows.append((np.append(found, 1 << BITS).astype(np.int32), np.append(SCALE * counts / max(1, b - a), 1.0).astype(np.float32)))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        own = z[at]
        return np.where(np.abs(own) <= l1, 0.0, -(own - np.sign(own) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for epoch in range(EPOCHS):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            at, x = rows[i]
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - good[i]) * x
            squares = n[at] + g * g
            z[at] += g - (np.sqrt(squares) - np.sqrt(n[at])) / alpha * w
            n[at] = squares
    final = weights(slice(None))
    return QualityModel(final[:-1].astype(np.float32), float(final[-1]))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from training: one in five, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from at most `sample_rows` labelled documents that are not held out.

    docs: doc_id, text; labels: doc_id, quality (1 good, 0 bad, null unknown). Of documents with the same
    doc_id, the one with the least text counts. Without labelled documents every text scores one half.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", "quality").distinct()
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = found.groupBy("doc_id", "quality").agg(F.min("text").alias("text")).toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending"), ("quality", "ascending")]).combine_chunks()
    texts = rows.column("text").combine_chunks()
    return train(pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts, rows.column("quality").to_numpy())


def score(docs: DataFrame, model: QualityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Every row with all its columns and the score of its text, 0 to 1; null and empty texts score by the bias alone.

    A column that is already called `into` is replaced.
    """
    own = free_name(docs, "scored_text")
    rows = docs.select(*(c for c in docs.columns if c != into), F.col(text).alias(own))
    return map_texts(rows, own, StructType().add(into, DoubleType()), lambda texts: [pa.array(model.score(texts).astype(float))])
