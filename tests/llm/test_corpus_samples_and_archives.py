"""Infilling samples, source differences and page archives against brute-force versions, on rows made up here."""

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import zstandard
from pyspark.sql import functions as F

from retailbooks.llm import archives, divergence, infilling, queries
from retailbooks.llm.rolling import flat

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def made_up_texts():
    dice = random.Random(5)
    words = ["".join(dice.choices("abcdeé中<PSM>", k=dice.randint(1, 9))) for _ in range(300)]
    blanks = [" ", " ", " ", "  ", "\n", "\t \r", "\x0b\x0c", "\xa0", " "]
    text = lambda n: "".join(dice.choice(blanks) + dice.choice(words) for _ in range(n))
    shared = text(3000)
    texts = [text(dice.randint(0, 60)) for _ in range(150)] + [text(9) + shared + text(dice.randint(0, 2000)) for _ in range(8)]
    return [*texts, None, "", " ", "\n\t ", "one", "one ", " one", "<P>", "a <S> b", "<", "x" * 30_000, " " * 30_000, "ab " * 20_000, "\x00\x1c"]


def infilled(doc_id, text, seed=42):
    """The definition, word by word."""
    text, digest = text or "", hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    units = UNIT.findall(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(h % (len(units) + 1) for h in (h1, h2))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_matches_its_definition_and_can_be_undone(spark):
    texts = made_up_texts()
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id but words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).select("*", F.lit("x").alias("Form"), F.lit(1).alias("draws"))
    found = infilling.fill_in_middle(docs).withColumn("again", infilling.restored()).collect()
    assert Counter((r["doc_id"], r["n_units"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in found) == Counter(
        (i, *infilled(i, t)) for i, t in rows)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"} and all(r["draws"] == 1 for r in found)
    assert Counter((r["doc_id"], r["again"]) for r in found) == Counter((i, t or "") for i, t in rows)


def test_every_cut_of_a_text_of_many_chunks(monkeypatch):
    monkeypatch.setattr(infilling, "SPACING", 16)
    monkeypatch.setattr(infilling, "SHORTEST", 3)
    monkeypatch.setattr(infilling, "LONGEST", 40)
    import pyarrow as pa
    counter = infilling.ChunkCounter()
    for text in made_up_texts()[:60]:
        text = text or ""
        breaks, units = infilling._breaks(flat(pa.array([text]))[0]), UNIT.findall(text)
        for k in range(len(units) + 1):
            n, (cut, _) = counter.cuts(text.encode(), breaks, 0, (k, len(units)))
            before = "".join(units[:k])
            assert (n, cut) == (len(units), (len(before.encode()), len(before)))
    assert len(counter.known) < counter.size


def by_brute_force(rows, least):
    """Differences of every pair of sources over all terms of their language, whether they occur or not."""
    counts, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(own):
            total = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = shares(sum((counts[lang, s] for s in names), Counter()))
        share = {s: shares(counts[lang, s]) for s in names}
        for s in names:
            pairs = [(sum(abs(share[s][t] - share[o][t]) for t in kept), o) for o in names if o != s]
            terms = [(share[s][t] - whole[t], t) for t in kept if counts[lang, s][t] and share[s][t] > whole[t]]
            for part, found, top in (("pair", pairs, None), ("term", terms, 50)):
                order = sorted(found, key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(order[:top], 1)}
    return out


def test_source_differences_match_dense_counts(spark):
    dice = random.Random(11)
    words = ["".join(dice.choices("abcdEFéß1-", k=dice.randint(1, 5))) for _ in range(250)]
    rows = [(dice.choice(["en", "de", None, ""]), dice.choice(["a", "b", "B", "é", None]), " ".join(dice.choices(words, k=dice.randint(0, 80)))) for _ in range(300)]
    rows += [("en", "copies", rows[0][2])] * 40 + [("en", "a", rows[0][2])] * 9 + [("fr", "x", "only few"), ("fr", "y", None), ("en", "empty", ""), ("en", "empty", "12 3")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(4).withColumn("term", F.lit(0))
    want = by_brute_force(rows, 7)
    got = divergence.source_divergence(docs, 7).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert {r["value"] for r in got if r["lang"] == "fr"} == {0}
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def pages(n=400):
    dice = random.Random(3)
    page = lambda: "<html>" + " ".join(dice.choices(["news", "é", "<p>", "\r\n\r\n", "text", "中"], k=dice.randint(5, 80))) + "</html>"
    html = [page() for _ in range(n)]
    return [*enumerate(html), *((n + i, h) for i, h in enumerate(html[:30] * 4)), (9001, None), (9002, ""), (9003, "x" * 5_000_000), (None, "no id")]


def digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_pages_come_back_from_their_archives(spark, tmp_path):
    rows = [(i, f"http://example.net/{i} é\n", h) for i, h in pages()]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3).withColumn("sha1", F.lit("own"))
    archives.write_archives(table, str(tmp_path / "warc"))
    greatest = {}
    for i, _, h in rows:
        greatest[h or ""] = max(greatest.get(h or "", -1), -1 if i is None else i)
    got = {r["page_id"]: r for r in archives.read_archives(spark, str(tmp_path / "warc")).collect()}
    assert len(got) == len(rows)
    for i, _, h in rows:
        r, text, last = got["" if i is None else str(i)], h or "", i is None or greatest[h or ""] == i
        assert (r["payload_bytes"], r["payload_digest"]) == (len(text.encode()), digest(text))
        assert (r["record_type"], r["refers_to"]) == (("response", None) if last else ("revisit", str(greatest[text])))
        assert (bytes(r["payload"]).decode() if last else r["payload"]) == (text if last else None)
        assert re.fullmatch(r"[!-~]+", r["url"])


def test_archives_are_plain_zstandard_with_a_dictionary_in_front(spark, tmp_path):
    table = spark.createDataFrame([(i, "http://example.net/", h) for i, h in pages()], "page_id long, url string, html string").coalesce(1)
    archives.write_archives(table, str(tmp_path / "warc"))
    files = [f for f in os.listdir(tmp_path / "warc") if f.endswith(".warc.zst")]
    with_dictionary = 0
    for name in files:
        data = (tmp_path / "warc" / name).read_bytes()
        if int.from_bytes(data[:4], "little") == archives.DICTIONARY_FRAME:
            with_dictionary += 1
            known = zstandard.ZstdCompressionDict(data[8 : 8 + int.from_bytes(data[4:8], "little")])
            # Any reader that skips skippable frames gets the same records.
            plain = zstandard.ZstdDecompressor(dict_data=known).stream_reader(data, read_across_frames=True).read()
            assert plain == b"".join(archives.expanded(data)) and plain.startswith(b"WARC/1.1\r\n")
    assert with_dictionary
    with pytest.raises(ValueError):
        list(archives.expanded(data[:-40]))


def test_an_empty_table_of_pages_gives_no_records(spark, tmp_path):
    archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "warc"))
    assert archives.read_archives(spark, str(tmp_path / "warc")).count() == 0


def test_queries_over_tables_with_nulls_and_repeats(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = Counter()
    for r in docs:
        n, form, prefix, middle, output = infilled(r["doc_id"], r["text"])
        want[r["doc_id"], n, form, prefix, middle, sha(output), sha(r["text"] or "")] += 1
    assert Counter(map(tuple, queries.infilled_texts(spark, folder).collect())) == want
    assert set(map(tuple, queries.source_differences(spark, folder).collect())) == by_brute_force([(r["lang"], r["source"], r["text"]) for r in docs], 30)
    held = spark.read.parquet(f"{folder}/pages.parquet").collect()
    greatest = {}
    for r in held:
        greatest[r["html"] or ""] = max(greatest.get(r["html"] or "", -1), r["page_id"])
    want = Counter()
    for r in held:
        text, top = r["html"] or "", greatest[r["html"] or ""]
        kind = ("response", None) if top == r["page_id"] else ("revisit", top)
        want[r["page_id"], len(text.encode()), digest(text), *kind] += 1
    assert Counter(map(tuple, queries.archived_pages(spark, folder).collect())) == want
