"""Exact repeats of long passages, by a logarithmic family of suffix arrays.

A passage is `length` bytes long, and every byte of a text begins one. Passages that are equal hold the
same smallest k-gram at the same place, so only those around equal k-grams need to meet. A first pass
writes down a few numbers for each such anchor. Stretches that are equal as a whole are settled by them;
of the others one copy each goes to the task of its k-gram.

There, stretches arrive in batches. Each batch gets a suffix array: all beginnings of passages, ordered
by a fingerprint of the passage, so that comparing two takes one step however much they share. It is
scanned against the arrays of earlier batches for equal passages and then joins them as a new level;
levels of like size merge, so that there are never more than a few.

Passages can also be told by their number of words. Each word then stands as a code of a few bytes, so
that a passage of so many words has a fixed length too, and both kinds go through the same steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from retailbooks.llm.rolling import Rolling, flat, mix, words
from retailbooks.llm.stages import finished, stored
from retailbooks.llm.texts import free_name, slices, with_row_key

#: Share of a passage that its k-gram takes up.
GRAM_SHARE = 4
#: Stretches with equal k-grams that one task takes; more are dealt to several tasks by fingerprint.
SHARED_ROWS = 1 << 15
#: Bytes of a word's code.
CODE = 6
#: Anchors alike that make up more than one in so many of all are looked up without a shuffle.
FREQUENT = 10_000
#: Bytes of stretches after which a task starts a new suffix family with the next k-gram.
FAMILY_BYTES = 1 << 25

#: The columns that take the place of a text.
ADDED = ["n_bytes", "removed", "kept", "passages"]
# Where by_word is true, places count bytes of the coded words in place of those of the text.
ANCHOR = "key long, gram long, whole long, start long, starts long, by_word boolean"
STRETCH = "key long, gram long, share long, shares long, start long, by_word boolean, wanted boolean, stretch binary"
FOUND = "key long, start long, end long, by_word boolean"


def coded(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all words, with a blank after every text, and where each text begins in them (and the end)."""
    begins, ends = words(data)
    codes = Rolling(data).between(begins, ends).view(np.uint8).reshape(-1, 8)[:, :CODE]
    before = np.searchsorted(begins, bounds) * CODE
    return np.insert(codes.ravel(), before[1:], ord(" ")), before + np.arange(len(bounds))


def _one(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A single text in the form that `coded` takes."""
    return np.frombuffer(text + b" ", np.uint8), np.array([0, len(text) + 1])


def _in_text(text: bytes, spans: list[dict]) -> list[dict]:
    """Start and end of all spans in bytes of the text; those of coded words go from the first to the last whole word."""
    found = [{"start": s["start"], "end": s["end"]} for s in spans if not s["by_word"]]
    if len(found) < len(spans):
        begins, ends = words(_one(text)[0])
        found += [{"start": int(begins[-(-s["start"] // CODE)]), "end": int(ends[s["end"] // CODE - 1])} for s in spans if s["by_word"]]
    return found


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, k-gram hash, hash of the whole stretch, first passage and number of passages of every anchor.

    `bounds`: where each text begins in `data` (and the end); a blank follows every text. An anchor is the
    leftmost smallest k-gram of one passage or of several in a row. A line said over and over gives equal stretches
    one after the other; the second then stands for all that follow, so that two anchors tell of any number.
    """
    gram = max(1, length // GRAM_SHARE)
    wide = length - gram + 1
    rolling = Rolling(data)
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = rolling.every(gram)
    # The smallest k-gram of a passage lies in one of two neighbouring blocks; the low bits hold its place there.
    bits = np.uint64(wide.bit_length())
    blocks = -(-len(hashes) // wide)
    ranked = np.full(blocks * wide, np.iinfo(np.uint64).max)
    ranked[: len(hashes)] = (hashes >> bits) << bits
    ranked = ranked.reshape(blocks, wide)
    ranked[:, :] |= np.arange(wide, dtype=np.uint64)
    after = np.minimum.accumulate(ranked[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(ranked, axis=1).ravel()

    begins = np.arange(len(data) - length + 1)
    one, two = after[: len(begins)], before[wide - 1 : wide - 1 + len(begins)]
    second = (two >> bits) < (one >> bits)
    low = (np.uint64(1) << bits) - np.uint64(1)
    place = (np.where(second, two, one) & low).astype(np.int64)
    place += (begins + np.where(second, wide - 1, 0)) // wide * wide

    # Passages must not reach beyond their text.
    inside = np.zeros(len(begins) + 1, np.int8)
    lasts = bounds[1:] - 1 - length
    own = np.flatnonzero(lasts >= bounds[:-1])
    inside[bounds[own]] += 1
    inside[lasts[own] + 1] -= 1
    inside = np.cumsum(inside[:-1]).astype(bool)
    new = np.diff(place, prepend=-1) != 0
    new[bounds[own]] = True
    first = np.flatnonzero(new & inside)
    breaks = np.flatnonzero(new | ~inside)
    last = np.append(breaks, len(begins))[np.searchsorted(breaks, first, side="right")]
    whole = mix(rolling.between(first, last - 1 + length) + (place[first] - first).astype(np.uint64))
    row = np.searchsorted(bounds, first, side="right") - 1

    # Stretches that equal the two before them are left to the second of these.
    alike = (whole[1:] == whole[:-1]) & (row[1:] == row[:-1])
    own = np.ones(len(row), bool)
    own[2:] = ~(alike[1:] & alike[:-1])
    row, first, whole, last = row[own], first[own], whole[own], last[np.roll(own, -1)]
    return row, hashes[place[first]], whole, first - bounds[row], last - first


class SuffixFamily:
    """Sorted arrays of passage fingerprints with the place of one passage for each; like-sized arrays merge."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, prints: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Put in a batch; the places, in it or before it, of passages that are now known to repeat."""
        order = np.argsort(prints, kind="stable")
        prints, places = prints[order], places[order]
        same = np.r_[False, prints[1:] == prints[:-1]]
        repeated = [places[same | np.r_[same[1:], False]]]
        prints, places = prints[~same], places[~same]
        for known, where in self.levels:
            at = np.minimum(np.searchsorted(known, prints), len(known) - 1)
            hit = known[at] == prints
            repeated += [places[hit], where[at[hit]]]
            prints, places = prints[~hit], places[~hit]
        if len(prints):
            self.levels.append((prints, places))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            joined, where = (np.concatenate(x) for x in zip(self.levels.pop(), self.levels.pop(), strict=True))
            order = np.argsort(joined, kind="stable")
            self.levels.append((joined[order], where[order]))
        return np.concatenate(repeated)


def anchored(rows: DataFrame, length: int, coded_length: int) -> DataFrame:
    """The anchors of every text, and of its coded words unless their length is 0. rows: key, text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = flat(part.column("text"))
            for by_word in (False, True) if coded_length else (False,):
                row, *numbers = anchors(*coded(*texts), coded_length) if by_word else anchors(*texts, length)
                columns = [part.column("key").to_numpy()[row], *(n.view(np.int64) for n in numbers), np.full(len(row), by_word)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "gram", "whole", "start", "starts", "by_word"])

    return rows.mapInArrow(run, ANCHOR)


def _stretches(rows: DataFrame, length: int, coded_length: int) -> DataFrame:
    """The text around each listed anchor, once for each task that looks at it. rows: key, text, looked (list of anchors)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            held = []
            for key, text, looked in zip(*(part.column(c).to_pylist() for c in ("key", "text", "looked")), strict=True):
                data = text.encode()
                codes = coded(*_one(data))[0].tobytes() if any(a["by_word"] for a in looked) else b""
                for a in looked:
                    source, long = (codes, coded_length) if a["by_word"] else (data, length)
                    piece = source[a["start"] : a["start"] + a["starts"] - 1 + long]
                    held += [(key, a["gram"], share, a["shares"], a["start"], a["by_word"], a["wanted"], piece) for share in range(a["shares"])]
                if len(held) >= 4096:
                    yield _batch(held)
                    held = []
            if held:
                yield _batch(held)

    def _batch(held: list[tuple]) -> pa.RecordBatch:
        columns = zip(*held, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "gram", "share", "shares", "start", "by_word", "wanted", "stretch"])

    return rows.mapInArrow(run, STRETCH)


def _by_family(parts: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch | None]:
    """The parts of stretches in order of their k-grams, with a None where over `most` bytes were read and the next ones can't match them."""
    size, last = 0, None
    for part in parts:
        if not len(part):
            continue
        own = np.stack([part.column(c).to_numpy() for c in ("gram", "share")], axis=1)
        if size > most:
            other = np.flatnonzero((own != last).any(axis=1))
            if len(other):
                if other[0]:
                    yield part.slice(0, other[0])
                yield None
                part, size = part.slice(other[0]), 0
        yield part
        size, last = size + part.nbytes, own[-1]
    if last is not None:
        yield None


def _scanned(stretches: DataFrame, length: int, coded_length: int) -> DataFrame:
    """(key, start, end, by_word) of the bytes in each wanted stretch that repeated passages cover."""

    most, family_bytes = max(length, coded_length), FAMILY_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family, keys, starts, kinds = SuffixFamily(), [], [], []
        low = high = np.zeros(0, np.int64)
        for part in _by_family(slices(batches, "stretch"), family_bytes):
            if part is None:
                key, start, by_word = (np.concatenate(x) for x in (keys, starts, kinds))
                hit = (high >= 0) & (start >= 0)
                columns = key[hit], (start + low)[hit], (start + high + np.where(by_word, coded_length, length))[hit], by_word[hit]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "start", "end", "by_word"])
                family, keys, starts, kinds = SuffixFamily(), [], [], []
                low = high = np.zeros(0, np.int64)
                continue
            sizes = pc.binary_length(part.column("stretch")).to_numpy()
            data = np.frombuffer(b"".join(part.column("stretch").to_pylist()), np.uint8)
            kinds.append(part.column("by_word").to_numpy(zero_copy_only=False))
            long = np.where(kinds[-1], coded_length, length)
            counts = sizes - long + 1
            inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            begin = np.repeat(np.cumsum(sizes) - sizes, counts) + inner
            prints = Rolling(data).between(begin, begin + np.repeat(long, counts))
            share, shares = (np.repeat(part.column(c).to_numpy().astype(np.uint64), counts) for c in ("share", "shares"))
            row = np.repeat(np.arange(len(low), len(low) + len(part)), counts)
            mine = prints % shares == share
            found = family.add(prints[mine], (row * most + inner)[mine])
            low, high = np.r_[low, np.full(len(part), most)], np.r_[high, np.full(len(part), -1)]
            np.minimum.at(low, found // most, found % most)
            np.maximum.at(high, found // most, found % most)
            keys.append(part.column("key").to_numpy())
            starts.append(np.where(part.column("wanted").to_numpy(zero_copy_only=False), part.column("start").to_numpy(), -1))

    return stretches.repartition("gram", "share").sortWithinPartitions("gram", "share").mapInArrow(run, FOUND)


def _runs(spans: list[dict]) -> list[dict]:
    """The spans in order, with those that touch joined."""
    runs = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if runs and span["start"] <= runs[-1]["end"]:
            runs[-1]["end"] = max(runs[-1]["end"], span["end"])
        else:
            runs.append(span)
    return runs


def keyed(docs: DataFrame, text: str) -> DataFrame:
    """key, text (never null) and row, the other columns that no new one replaces."""
    docs = docs.drop(*ADDED)
    key = free_name(docs, "row_key")
    return with_row_key(docs, key).select(
        F.struct(*(c for c in docs.columns if c != text)).alias("row"), F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")
    )


def cut(rows: DataFrame, covered: DataFrame, as_text: bool, cut_words: bool = True) -> DataFrame:
    """Take the covered bytes out of every text. rows: row, key, text; covered: key, covered (list of start, end and by_word).

    What is left is returned as bytes, or with `as_text` as the whole characters among them.
    """
    span = StructType().add("start", LongType()).add("end", LongType())
    kinds = [LongType(), ArrayType(span), StringType() if as_text else BinaryType(), ArrayType(span)]
    out = StructType([rows.schema["row"], *(StructField(name, kind) for name, kind in zip(ADDED, kinds, strict=True))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sizes, removed, kept, passages = [], [], [], []
            for text, covered in zip(part.column("text").to_pylist(), part.column("covered").to_pylist(), strict=True):
                data, covered = text.encode(), covered or []
                runs = _runs(_in_text(data, [s for s in covered if cut_words or not s["by_word"]]))
                passages.append(_runs(_in_text(data, [s for s in covered if s["by_word"]])))
                edges = [0, *(e for r in runs for e in (r["start"], r["end"])), len(data)]
                sizes.append(len(data))
                removed.append(runs)
                left = [data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]
                kept.append("".join(x.decode(errors="ignore") for x in left) if as_text else b"".join(left))
            spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [pa.array(sizes, pa.int64()), pa.array(removed, spans), pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(passages, spans)]
            yield pa.RecordBatch.from_arrays([part.column("row"), *columns], names=out.names)

    texts = rows.join(covered.hint("merge"), "key", "left").select("row", "text", "covered")
    return texts.mapInArrow(run, out).select("row.*", *ADDED)


def _among(found: DataFrame, counted: DataFrame, on: list[str]) -> DataFrame:
    """The anchors found that `counted` lists by `on`, with n, the number of anchors that each entry stands for.

    An anchor that very many texts hold isn't shuffled, where it would meet in one task. Each such entry stands for
    more than one in FREQUENT of the anchors counted, so there are always fewer than FREQUENT to broadcast.
    """
    total = counted.agg(F.sum("n")).first()[0] or 0
    often = F.col("n") * FREQUENT > total
    frequent = F.broadcast(counted.where(often).select(on))
    others = found.join(frequent, on, "leftanti").join(counted.where(~often).select(on).hint("merge"), on, "leftsemi")
    return found.join(frequent, on, "leftsemi").unionByName(others)


def shared_anchors(found: DataFrame) -> DataFrame:
    """The anchors, of those found, whose k-gram stands in several places."""
    return _among(found, stored(found.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")), ["gram"])


def covered_by_repeats(rows: DataFrame, shared: DataFrame, length: int, coded_length: int) -> DataFrame:
    """Per key of a text with repeated passages, what they cover: start, end and by_word. rows: key, text; shared: their shared anchors."""
    kinds = stored(shared.groupBy("gram", "whole").agg(F.count("*").alias("n"), F.min(F.struct("key", "start", "starts", "by_word")).alias("at")))
    long = F.when(F.col("by_word"), coded_length).otherwise(length)
    passage = [F.col("start"), (F.col("start") + F.col("starts") - 1 + long).alias("end"), F.col("by_word")]
    settled = _among(shared, kinds.where("n > 1"), ["gram", "whole"]).select("key", *passage)
    several = kinds.groupBy("gram").agg(F.ceil(F.count("*") / SHARED_ROWS).cast("int").alias("shares"), F.count("*").alias("kinds"))
    looked = kinds.join(stored(several.where("kinds > 1")), "gram").select("at.*", "gram", "shares", (F.col("n") == 1).alias("wanted"))
    by_text = looked.groupBy("key").agg(F.collect_list(F.struct("gram", "shares", "start", "starts", "by_word", "wanted")).alias("looked"))
    around = _stretches(rows.select("key", "text").join(by_text.hint("merge"), "key"), length, coded_length)
    every = settled.unionByName(_scanned(around, length, coded_length))
    return every.groupBy("key").agg(F.collect_list(F.struct("start", "end", "by_word")).alias("covered"))


def without_repeats(
    docs: DataFrame, length: int = 400, text: str = "text", as_text: bool = False, n_words: int = 0, cut_words: bool = True
) -> DataFrame:
    """Every row without its text, with n_bytes, removed, kept and passages.

    Texts are taken as UTF-8 bytes. Each byte that lies in a passage of `length` bytes which also begins
    anywhere else, in the same text or another, is removed, at all its places. removed lists the runs of
    such bytes (start, end), kept holds the other bytes; a cut may divide a character. With `as_text`, kept
    is a string, without the rest of divided characters. Null texts count as
    empty; texts shorter than a passage, such as empty ones, are kept whole. Rows alike are texts of their
    own, so that long ones remove each other. Columns already called like the new ones are replaced.

    With `n_words`, passages of so many words that stand in several places are removed too, however few bytes
    they have. White space separates words; how much of it, and which, makes no difference. passages lists the runs
    of such words; without `cut_words` they are listed only, and stay in the text.
    """
    coded_length = n_words * CODE
    # Stored with their keys: a later job could divide the input in another way, after a loss of executors.
    rows = stored(keyed(docs, text))

    def covered() -> DataFrame:
        shared = finished(docs.sparkSession, lambda: shared_anchors(stored(anchored(rows.select("key", "text"), length, coded_length))))
        return covered_by_repeats(rows, shared, length, coded_length)

    return cut(rows, finished(docs.sparkSession, covered), as_text, cut_words)
