"""Fill-in-the-middle samples: texts cut in three at word boundaries, with the middle moved to the end.

Where the cuts fall depends on how many words a text has, so every text is counted before it is cut. Texts of
a corpus share long passages, and those are counted once: a rolling hash cuts texts into chunks at places that
only the bytes around them decide, so that shared passages give equal chunks. A cache keeps a chunk's summary
under its whole content: the words that end inside it, its characters, and whether it begins and ends with
white space. Summaries add up to a text's count and lead to the chunk that a cut falls in; only that is searched.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from retailbooks.llm.rolling import Rolling, flat
from retailbooks.llm.texts import free_name, slices

#: Bytes that decide whether a chunk ends behind them, and the share of places where one does.
WINDOW, SPACING = 32, 1024
#: Bytes of a chunk: at least, unless its text ends, and at most.
SHORTEST, LONGEST = 256, 8192
#: Bytes of chunks that a Python task remembers before it starts anew.
REMEMBERED = 1 << 25

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
BLANKS = frozenset(b"\x20\t\n\x0b\x0c\r")
INNER_BYTES = bytes(range(0x80, 0xC0))


class Summary(NamedTuple):
    """What a chunk adds to its text. A word that reaches its end counts with the next chunk, or the text's end."""

    ends: int
    chars: int
    blank_first: bool
    blank_last: bool


def _chars(data: bytes) -> int:
    return len(data.translate(None, INNER_BYTES))


def _breaks(data: np.ndarray) -> list[int]:
    """The places of a batch of texts where a chunk may end, as the bytes before them decide."""
    if len(data) < WINDOW:
        return []
    return (np.flatnonzero(Rolling(data).every(WINDOW) % np.uint64(SPACING) == 0) + WINDOW).tolist()


class ChunkCounter:
    """Counts the words of texts, and finds where a number of them ends, from summaries of their chunks."""

    def __init__(self) -> None:
        self.known: dict[bytes, Summary] = {}
        self.size = 0

    def summary(self, chunk: bytes) -> Summary:
        found = self.known.get(chunk)
        if found is None:
            blank_last = chunk[-1] in BLANKS
            found = Summary(len(chunk.split()) - (not blank_last), _chars(chunk), chunk[0] in BLANKS, blank_last)
            if self.size > REMEMBERED:
                self.known, self.size = {}, 0
            self.known[chunk] = found
            self.size += len(chunk)
        return found

    def cuts(self, text: bytes, breaks: list[int], offset: int, draws: tuple[int, int]) -> tuple[int, list[tuple[int, int]]]:
        """The units of a text, and for each draw modulo their number plus one, in order, where so many units end (byte, character).

        A unit is a word with the white space before it, or white space at the end. `breaks` lists where chunks may
        end, with the text beginning at `offset`.
        """
        chunks, sums, start, chars, ends, open_word = [], [], 0, 0, 0, False
        while start < len(text):
            at = bisect_left(breaks, offset + start + SHORTEST)
            stop = min(breaks[at] - offset if at < len(breaks) else len(text), start + LONGEST, len(text))
            chunk = text[start:stop]
            own = self.summary(chunk)
            border = open_word and own.blank_first
            chunks.append((start, chars, border, chunk))
            ends += border + own.ends
            sums.append(ends)
            start, chars, open_word = stop, chars + own.chars, not own.blank_last
        units = ends + (len(text) > 0)  # the last word, or white space behind it
        places = []
        for k in sorted(d % (units + 1) for d in draws):
            if k in (0, units):
                places.append((len(text), chars) if k else (0, 0))
                continue
            i = bisect_left(sums, k)
            start, before, border, chunk = chunks[i]
            inner = k - (sums[i - 1] if i else 0) - border
            # Without inner ones, it is the word that ended with the chunk before.
            stop = next(islice(WORD.finditer(chunk), inner - 1, None)).end() if inner else 0
            places.append((start + stop, before + _chars(chunk[:stop])))
        return units, places


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Every row without its text, with n_units, form, prefix_chars, middle_chars and output.

    n_units counts words, each with the white space before it, and white space at the end. `rate` in a hundred
    texts are cut behind two of them and put in one of two forms: psm, <P> prefix <S> suffix <M> middle, or, for
    `suffix_first` in a hundred of those, spm, <S> suffix <P> prefix <M> middle. The draws are a digest of `seed`
    and the row's id, so a text is cut alike in every run; rows alike give rows alike, and a null id counts as empty.

    All others have form plain, no lengths, and their text as output: empty and null texts (as empty ones) and texts
    that hold one of the three marks. Texts are cut whole, however long. Columns already called like the new ones are
    replaced.
    """
    added = StructType().add("n_units", LongType()).add("form", StringType()).add("prefix_chars", LongType())
    added = added.add("middle_chars", LongType()).add("output", StringType())
    keep = [c for c in docs.columns if c.lower() not in {text.lower(), *added.names}]
    out, draws = StructType([*docs.select(keep).schema.fields, *added.fields]), free_name(docs, "draws")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    numbers = F.array(*(F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, kinds = ChunkCounter(), [pa.int64(), pa.string(), pa.int64(), pa.int64()]
        for batch in slices(batches, text):
            data, starts = flat(batch.column(text))
            breaks = _breaks(data)
            drawn = batch.column(draws).flatten().to_numpy().reshape(-1, 4).tolist()
            whole, rows = data.tobytes(), []
            for start, end, (one, two, cut, order) in zip(starts[:-1].tolist(), starts[1:].tolist(), drawn, strict=True):
                own = whole[start : end - 1]
                units, ((a, a_chars), (b, b_chars)) = counter.cuts(own, breaks, start, (one, two))
                if not own or cut % 100 >= rate or any(mark in own for mark in (PREFIX, SUFFIX, MIDDLE)):
                    rows.append((units, "plain", None, None, own))
                    continue
                first, last = PREFIX + own[:a], SUFFIX + own[b:]
                form, outer = ("spm", last + first) if order % 100 < suffix_first else ("psm", first + last)
                rows.append((units, form, a_chars, b_chars - a_chars, outer + MIDDLE + own[a:b]))
            *others, outputs = zip(*rows, strict=True)
            columns = [*map(pa.array, others, kinds), pa.array(outputs, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *columns], names=out.names)

    return docs.select(*keep, text, numbers.alias(draws)).mapInArrow(run, out)


def restored(output: str = "output", form: str = "form") -> F.Column:
    """The text that an output was made from."""
    part = F.split(output, "<[PSM]>", -1)
    in_order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    texts = [F.when(F.col(form) == name, F.concat(*(F.get(part, F.lit(i)) for i in places))) for name, places in in_order.items()]
    return F.coalesce(*texts, F.col(output))
