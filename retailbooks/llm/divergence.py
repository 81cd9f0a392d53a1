"""How the wording of a corpus's sources differs, within each language.

Copies of a text are counted first and read once: each distinct text of a language carries how often every source
has it, and its terms count as often as that. Of a source's terms only those that occur are ever listed. Two
sources are compared by what their own terms add to the difference that terms in neither of them make.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailbooks.llm.stages import stored
from retailbooks.llm.texts import slices

#: Documents of a language that a term must stand in to be compared.
LEAST_DOCUMENTS = 30
#: Added to every count, so that terms that a source lacks have a share too; shares are whole numbers out of SCALE.
SMOOTHING, SCALE = 5, 1_000_000_000
#: Letters, and all characters beyond ASCII, in UTF-8 and with A-Z in lower case.
TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Entries of counted terms that a Python task holds before it passes them on.
HELD_TERMS = 500_000

COUNTED = "lang string, source string, term string, count long, docs long"


def collapsed(docs: DataFrame) -> DataFrame:
    """Each distinct text of a language once, with the number of its copies in every source. docs: lang, source, text."""
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    keyed = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = keyed.groupBy("lang", "digest", "source").agg(F.count("*").alias("copies"))
    sources = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("sources"))
    # Copies meet before the shuffle, so a text that very many documents hold travels once from each task.
    texts = keyed.groupBy("lang", "digest").agg(F.min("text").alias("text"))
    return texts.join(sources, ["lang", "digest"]).drop("digest")


def term_counts(texts: DataFrame, least_documents: int) -> DataFrame:
    """Per language, source and term in at least `least_documents` of the language: count there, and in_lang. texts: see `collapsed`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, docs = defaultdict(Counter), defaultdict(Counter)
        for batch in slices(batches, "text"):
            for lang, text, sources in zip(*(batch.column(c).to_pylist() for c in ("lang", "text", "sources")), strict=True):
                found = Counter(TERM.findall(text.encode().lower()))
                for s in sources:
                    group, copies = (lang, s["source"]), s["copies"]
                    counts[group].update(found if copies == 1 else {t: n * copies for t, n in found.items()})
                    docs[group].update(found.keys() if copies == 1 else dict.fromkeys(found, copies))
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield from listed(counts, docs)
                counts, docs = defaultdict(Counter), defaultdict(Counter)
        yield from listed(counts, docs)

    def listed(counts: dict, docs: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), own in counts.items():
            terms, n = list(own), len(own)
            columns = [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(terms, pa.binary()).cast(pa.string())]
            within = docs[lang, source]
            columns += [pa.array(own.values(), pa.int64()), pa.array([within[t] for t in terms], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "count", "docs"])

    # Counts are summed in the tasks already. One shuffle brings all sources' counts of a term together, a few rows
    # for each task that met it, and most terms are too rare to leave it.
    found = texts.select("lang", "text", "sources").mapInArrow(run, COUNTED).repartition("lang", "term")
    own = found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    whole = own.select("lang", "source", "term", "count", F.sum("count").over(term).alias("in_lang"), F.sum("docs").over(term).alias("docs"))
    return whole.where(F.col("docs") >= least_documents).drop("docs")


def _share(count: F.Column, total: F.Column, terms: F.Column) -> F.Column:
    """The smoothed share of a term, out of SCALE and at least 1, in whole numbers throughout; null without terms."""
    number = lambda c: c.cast("decimal(20,0)")
    parts = F.lit(SCALE).cast("decimal(10,0)") * (number(count) + SMOOTHING)
    return 1 + F.call_function("div", parts, F.nullif(number(total) + SMOOTHING * number(terms), F.lit(0)))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = 50) -> DataFrame:
    """What sets the sources of each language apart: lang, source, part, item, value, rank.

    docs: lang, source, text; nulls count as empty texts, other columns are not read. Terms in at least
    `least_documents` documents of a language are compared, copies counting each. Part 'pair' lists every other
    source of the language by how far the shares of all terms differ, part 'term' the `top_terms` terms that a source
    uses more than its language does. Ranks go from the greatest value down, then by item. Sources without terms,
    such as those of empty texts only, are compared too; in a language without terms every difference is 0. An
    empty table gives no rows.
    """
    texts = stored(collapsed(docs))
    groups = texts.select("lang", F.explode("sources.source").alias("source")).distinct()
    own = stored(term_counts(texts, least_documents))
    langs = own.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("count").alias("lang_total"))
    totals = own.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    none = _share(F.lit(0), F.col("total"), F.col("terms"))
    groups = stored(groups.withColumn("none", F.coalesce(none, F.lit(0))))
    shares = stored(own.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "none", _share(F.col("count"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("lang_share")))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    typical = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    typical = typical.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)
    pairs = _differences(groups, shares).select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
    return typical.unionByName(pairs.withColumn("rank", F.row_number().over(by_value)))


def _differences(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Per language and ordered pair of its sources, the summed differences of all terms' shares: lang, source, other, value."""
    a, b = groups.alias("a"), groups.alias("b")
    apart = F.abs(F.col("a.none") - F.col("b.none"))
    couple = lambda x, y: [F.least(x, y).alias("source"), F.greatest(x, y).alias("other")]
    # As if no term occurred in either.
    absent = a.join(b, "lang").where("a.source < b.source").select("lang", *couple("a.source", "b.source"), (F.col("a.terms") * apart).alias("value"))
    # What terms of one source change, the other lacking them; equal shares are counted together.
    alike = shares.groupBy("lang", "source", "none", "share").agg(F.count("*").alias("n")).alias("a")
    single = alike.join(b, "lang").where("a.source <> b.source").select(
        "lang", *couple("a.source", "b.source"), (F.col("n") * (F.abs(F.col("share") - F.col("b.none")) - apart)).alias("value"))
    # What terms in both change beyond that.
    a, b = shares.alias("a"), shares.alias("b")
    difference = lambda x, y: F.abs(F.col(x) - F.col(y))
    beyond = difference("a.share", "b.share") - difference("a.share", "b.none") - difference("a.none", "b.share") + apart
    shared = a.join(b, ["lang", "term"]).where("a.source < b.source").select("lang", *couple("a.source", "b.source"), beyond.alias("value"))
    sums = absent.unionByName(single).unionByName(shared).groupBy("lang", "source", "other").agg(F.sum("value").cast("long").alias("value"))
    return sums.unionByName(sums.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))
