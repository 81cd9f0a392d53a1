"""Personal data in texts: rules for known kinds, and labels learnt from them for the kinds that rules miss.

E-mail and IP addresses, card and phone numbers are found by their form. They are the seeds: a label that
stands before several different seeds, such as "contact no:", is likely to announce personal data too.
Labels and the values behind them form a graph. A label is trusted as far as its values are, and a value
as far as its best label; a few rounds spread trust from the seeds. What else stands behind a trusted
label and looks like an identifier is personal data of the kind "id", and a seed for further labels,
until no new label is found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from retailbooks.llm.stages import stored
from retailbooks.llm.texts import free_name, map_texts, slices, with_row_key

#: Kinds of personal data, in the order in which spans with equal starts are listed.
KINDS = ["email", "ip", "card", "phone", "id"]
ROUNDS = 3
#: Least trust in a label, and the least number of different seeds behind it.
TRUST, SEEDS = 0.6, 3

# No match can begin within a run of digits unless one begins at its start, so later starts are not tried.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"

#: What may be an identifier: a short word with five digits or more.
NUMBERED = re.compile(r"[0-9](?:[^\s0-9]{0,3}[0-9]){4,}")
#: Characters of the longest identifier behind a label, and of the stretch before a value where its label is looked for.
LONGEST = 64
#: A label: one or two words and a sign that announces a value.
LABEL = re.compile(r"((?:[^\W\d_]+[ .-]{1,2})?[^\W\d_]+)\.? ?[:=#] ?[\"'(<]?$")
#: Without such a sign, up to three words and the blank behind them, which tells them from a label with one.
WORDING = re.compile(r"((?:[^\W\d_]+ ){1,3})[\"'(<]?$")

SPAN = "struct<kind:string,start:long,end:long>"
MENTION = "struct<kind:string,start:long,end:long,label:string,value:long>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Local part, @ and a domain with a dot. Every @ is looked at once, so long words cost no more than others."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1)
        free = at + 1
        if start < at and domain:
            free = domain.end()
            yield start, free
        at = text.find("@", free)


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def valid_card(digits: str) -> bool:
    """Whether the last digit is right by the Luhn rule."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def by_form(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all personal data that has a form of its own."""
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if 12 <= m.end() - m.start() and 12 <= len(digits := _digits(m[0])) <= 19 and valid_card(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def mentions(text: str | None, longest: int = LONGEST) -> list[dict]:
    """All personal data by form, and with a null kind what stands behind a label and may be an identifier."""
    if not text:
        return []
    found = by_form(text)
    taken = sorted((a, b) for _, a, b in found)
    i = free = 0
    while m := NUMBERED.search(text, free):
        before, after = text[max(free, m.start() - longest) : m.start()], text[m.end() : m.end() + longest]
        start = m.start() - len(re.search(r"[^\s:=#\"'(<]*$", before)[0])
        end = free = m.end() + len(re.match(r"[^\s\"')>,;!?]*", after)[0].rstrip("."))
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if end - start <= longest and (i == len(taken) or taken[i][0] >= end):
            found.append((None, start, end))
    rows = []
    for kind, start, end in found:
        before = text[max(0, start - longest) : start]
        label = LABEL.search(before) or WORDING.search(before)
        if kind or label:
            value = int.from_bytes(blake2b(text[start:end].encode(), digest_size=8).digest(), "little", signed=True)
            rows.append({"kind": kind, "start": start, "end": end, "label": label and label[1].lower(), "value": value})
    return rows


def trusted_labels(behind: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """The labels (column label) that announce personal data. behind: label, value, seed (whether the value is known as such)."""
    edges = stored(behind.groupBy("label", "value").agg(F.max("seed").alias("seed")))
    known = 0
    while True:
        trusted = stored(_trusted_by_seeds(edges, rounds))
        found = trusted.count()
        if found == known:
            return trusted
        known = found
        learnt = edges.join(trusted, "label").select("value", F.lit(True).alias("learnt")).distinct()
        edges = stored(edges.join(learnt, "value", "left").select("label", "value", (F.col("seed") | F.coalesce("learnt", F.lit(False))).alias("seed")))


def _trusted_by_seeds(edges: DataFrame, rounds: int) -> DataFrame:
    """The labels that enough seeds stand behind. edges: label, value, seed, each pair of label and value once."""
    seeds = edges.groupBy("label").agg(F.sum(F.col("seed").cast("int")).alias("seeds"))
    values = edges.select("value", F.col("seed").cast("double").alias("trust"))
    for _ in range(rounds):
        known = values.groupBy("value").agg(F.max("trust").alias("trust"))
        labels = stored(edges.join(known, "value").groupBy("label").agg((F.sum("trust") / (F.count("*") + 1)).alias("trust")))
        values = edges.join(labels, "label").select("value", F.when(F.col("seed"), 1.0).otherwise(F.col("trust")).alias("trust"))
    return labels.join(seeds, "label").where((F.col("trust") >= TRUST) & (F.col("seeds") >= SEEDS)).select("label")


def private_spans(docs: DataFrame, text: str = "text", longest: int = LONGEST) -> DataFrame:
    """Every row without its text, with `spans`: kind, start and end (in characters) of all personal data, by start.

    Spans of different kinds may overlap. Null and empty texts have none. Rows alike stay rows of their
    own, but the same value counts once for a label. A column that is already called spans is replaced.

    Texts are searched whole. Data with a form of its own may have any length; an identifier behind a label has at
    most `longest` characters, and its label stands within as many before it.
    """
    docs = docs.drop("spans")
    key = free_name(docs, "row_key")
    rows = with_row_key(docs, key).select(F.struct(*(c for c in docs.columns if c != text)).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    kind = StructType.fromDDL(f"mentions array<{MENTION}>")
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("value", pa.int64())]))
    read = stored(map_texts(rows, "text", kind, lambda texts: [pa.array([mentions(t, longest) for t in texts.to_pylist()], arrow)]))

    labelled = read.select("key", F.explode("mentions").alias("m")).select("key", "m.*").where("label is not null")
    trusted = trusted_labels(labelled.select("label", "value", F.col("kind").isNotNull().alias("seed")))
    new = F.struct(F.lit("id").alias("kind"), "start", "end")
    learnt = labelled.where("kind is null").join(trusted, "label").groupBy("key").agg(F.collect_list(new).alias("learnt"))
    order = F.array(*map(F.lit, KINDS))
    known = F.transform(F.filter("mentions", lambda m: m.kind.isNotNull()), lambda m: F.struct(m.kind.alias("kind"), m.start.alias("start"), m.end.alias("end")))
    every = F.concat(known, F.coalesce("learnt", F.array().cast(f"array<{SPAN}>")))
    ranked = F.array_sort(F.transform(every, lambda s: F.struct(s.start, F.array_position(order, s.kind), s.end, s.alias("span"))))
    return read.join(learnt, "key", "left").select("row.*", F.transform(ranked, lambda r: r.span).alias("spans"))


def without_private_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row with [email], [ip], [card], [phone] or [id] in its text in place of each span of personal data.

    Spans that overlap become one, named after the first. Null texts stay null.
    """
    others = free_name(docs, "other_columns")
    rest = F.struct(*docs.columns).alias(others)
    found = private_spans(docs.select(rest, text), text).select(others, F.col(f"{others}.{text}").alias("text"), "spans")
    added = StructType().add("masked", StringType())
    out = StructType([found.schema[others], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = [t and mask(t, spans) for t, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(others), pa.array(texts, pa.string())], names=out.names)

    return found.mapInArrow(run, out).select(*(F.col("masked" if c == text else f"{others}.{c}").alias(c) for c in docs.columns))


def mask(text: str, spans: list[dict]) -> str:
    """The text with the kind of each span, in brackets, in its place. Spans are in order of their start."""
    parts, free = [], 0
    for span in spans:
        if span["start"] >= free:
            parts += [text[free : span["start"]], f"[{span['kind']}]"]
        free = max(free, span["end"])
    return "".join([*parts, text[free:]])
