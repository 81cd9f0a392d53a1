"""Byte-pair encoding and decoding with a public word-level vocabulary, in batched numpy merge rounds.

A text is cut at white space; equal words are encoded once and looked up afterwards. New words of a
batch lie as symbols in one flat array. Each round finds the lowest-ranked neighbouring pair of every
word by binary search over the sorted keys of all known pairs, and merges it in all words at once.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType
from tokenizers import Tokenizer

from retailbooks.llm.texts import map_texts, slices

#: Words that a Python worker remembers before it starts anew.
REMEMBERED_WORDS = 250_000
#: str.split() also cuts at these, which the vocabulary's pattern keeps in a word.
SEPARATORS = re.compile("[\x1c-\x1f]")
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")

#: Up to here Python's tables of letters and the library's are the same.
LATIN_END = "\u0250"
LATIN_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def _byte_letters() -> list[str]:
    """The visible character that stands for each byte in the vocabulary: itself, or one from U+0100 on in order."""
    spare = iter(range(0x100, 0x200))
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class _Places(dict):
    """The place of each word in the word table; an unknown word gets the next one and waits in `new`."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        self.new.append(word)
        return place


class WordBpe:
    """Encodes like the tokenizers library with the same file, with no special tokens added."""

    def __init__(self, path: str) -> None:
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocab, merges = model["vocab"], [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.special = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.last = np.array([vocab[c + model["end_of_word_suffix"]] for c in letters], np.int64)
        self.split = self.library.pre_tokenizer[0]
        self._forget()

    def _forget(self) -> None:
        self.places = _Places()
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols; unknown pairs come after all others."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.ranks[at], len(self.keys))

    def _merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces of text in one array, and how many each has."""
        none = len(self.keys)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data = np.frombuffer(b"".join(pieces), np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[data[ends]]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        rank = np.append(self._ranks(symbols[:-1], symbols[1:]), none)
        rank[ends] = none
        done_ids, done_owner = [], []
        while len(symbols):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(symbols)]))
            live = lowest < none
            done_ids.append(symbols[~live])
            done_owner.append(owner[~live])
            spots = np.flatnonzero(live & (rank == lowest))
            # In a row of overlapping hits, as in "aaaa", every second one merges.
            run = np.maximum.accumulate(np.where(np.diff(spots, prepend=-2) > 1, spots, 0))
            spots = spots[(spots - run) % 2 == 0]
            symbols[spots] = self.merged[rank[spots]]
            rank[spots] = rank[spots + 1]
            live[spots + 1] = False
            moved = np.cumsum(live)[spots] - 1
            symbols, owner, rank = symbols[live], owner[live], rank[live]
            # Only the pairs on both sides of a merged symbol are new.
            beside = np.zeros(len(symbols) + 1, bool)
            beside[moved] = beside[moved - 1] = True
            near = np.flatnonzero(beside[: len(symbols) - 1])
            near = near[owner[near] == owner[near + 1]]
            rank[near] = self._ranks(symbols[near], symbols[near + 1])
        ids, whose = np.concatenate(done_ids), np.concatenate(done_owner)
        order = np.argsort(whose, kind="stable")
        return ids[order].astype(np.int32), np.bincount(whose, minlength=len(pieces))

    def _pieces(self, words: list[str]) -> list[list[str]]:
        """The pieces of each word, normalised. Words hold no white space, so one call normalises all."""
        out = []
        for word in self.library.normalizer.normalize_str(" ".join(words)).split(" "):
            if word.isalpha():
                out.append([word])
            elif max(word, default="") < LATIN_END:
                out.append(LATIN_PIECES.findall(word))
            else:  # the library's own tables know which rarer characters are letters
                out.append([word[a:b] for _, (a, b) in self.split.pre_tokenize_str(word)])
        return out

    def _learn(self) -> None:
        """Encode the words that wait, and append them to the word table."""
        new, self.places.new = self.places.new, []
        specials = {}
        if self.special_pattern and self.special_pattern.search("\n".join(new)):
            specials = {i: [p for p in self.special_pattern.split(w) if p] for i, w in enumerate(new) if self.special_pattern.search(w)}
        pieces, counts, fixed = [], [], {}
        for i, own in enumerate(self._pieces(new)):
            before = len(pieces)
            if i in specials:
                for part in specials[i]:
                    if part in self.special:
                        fixed[len(pieces)] = self.special[part]
                        pieces.append("!")
                    else:
                        pieces += self._pieces([part])[0]
            else:
                pieces += own
            counts.append(len(pieces) - before)
        ids, sizes = self._merge([p.encode() for p in pieces]) if pieces else (np.zeros(0, np.int32), [])
        ends = np.r_[0, np.cumsum(sizes)].astype(np.int64)
        for piece, special in fixed.items():
            ids[ends[piece]] = special
        self.starts = np.r_[self.starts, self.starts[-1] + ends[np.cumsum(counts)]]
        self.ids = np.r_[self.ids, ids]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids start (with the end as last entry)."""
        if len(self.places) > REMEMBERED_WORDS:
            self._forget()
        places, counts = [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if text:
                words = [w for w in WHITE_SPACE.split(text) if w] if SEPARATORS.search(text) else text.split()
                places.append(np.fromiter(map(self.places.__getitem__, words), np.int64, len(words)))
                counts[i] = len(words)
        if self.places.new:
            self._learn()
        if not counts.any():
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        place = np.concatenate(places)
        starts = self.starts[place]
        sizes = self.starts[place + 1] - starts
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])]
        return ids, np.r_[0, ends][np.r_[0, np.cumsum(counts)]]


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    """One encoder for each file and Python worker."""
    return WordBpe(path)


@lru_cache(maxsize=2)
def token_table(path: str) -> np.ndarray:
    """The token of every id, without what only encoding needs."""
    with open(path, encoding="utf-8") as file:
        known = json.load(file)
    ids = known["model"]["vocab"] | {t["content"]: t["id"] for t in known["added_tokens"]}
    tokens = np.full(max(ids.values()) + 1, "", object)
    tokens[list(ids.values())] = list(ids)
    return tokens


def encode(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Every row with the token ids of its text in place of the text.

    `vocabulary` is the path of the vocabulary file, the same on every machine. Null and empty texts
    give an empty list, strings of special tokens in a text their own ids. A column that is already
    called `ids` is replaced.
    """

    def work(texts: pa.Array) -> list[pa.Array]:
        flat, starts = word_bpe(vocabulary).encode(texts.to_pylist())
        return [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(flat, pa.int32()))]

    keep = [c for c in df.columns if c not in (text, ids)]
    return map_texts(df, text, StructType().add(ids, ArrayType(IntegerType())), work, keep)


def decode(df: DataFrame, vocabulary: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Every row with the text that its ids stand for in place of the ids: the tokens joined by single spaces.

    Word ends stay marked, as the vocabulary has no decoder of its own. A null list gives an empty
    text; ids that the vocabulary lacks are left out. A column that is already called `text` is replaced.
    """
    keep = [c for c in df.columns if c not in (text, ids)]
    out = StructType([*df.select(keep).schema.fields]).add(text, StringType())

    def run(batches):
        tokens = token_table(vocabulary)
        for batch in slices(batches, ids):
            lists = batch.column(ids)
            flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            known = (flat >= 0) & (flat < len(tokens))
            ends = np.r_[0, np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy())]
            texts = (" ".join(tokens[flat[a:b][known[a:b]]]) for a, b in zip(ends[:-1], ends[1:], strict=True))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(texts, pa.string())], names=out.names)

    return df.select(*keep, ids).mapInArrow(run, out)
