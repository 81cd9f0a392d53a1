"""Every text operator against a brute-force version, on small rows that are made up here, odd ones among them."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from retailbooks.llm import bpe, licences, near_copies, near_vectors, packing, private_data, quality, repeats, sketches
from retailbooks.llm.queries import vocabulary_path

# Columns that the operators themselves add or use within.
CLASHES = ["kept", "component_id", "spans", "places", "row_key", "score", "sequence_id", "Row"]


def corpus() -> list[str | None]:
    """Made-up texts: copies and near copies, shared passages, odd and empty ones."""
    dice = random.Random(7)
    known = ["".join(dice.choices("abcdefgé中", k=dice.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(dice.choices(known, k=dice.randint(1, 150))) for _ in range(60)]
    for source in texts[:10]:
        words = source.split()
        words[len(words) // 2] = "changed"
        texts += [source, source.upper(), " ".join(words), source + " and a few more words"]
    passage = " ".join(dice.choices(known, k=20))
    texts += [f"{a} {passage} {b}" for a, b in zip(texts[10:20], texts[20:30], strict=True)]
    return [*texts, None, None, "", "", " \t\n", "one", "one", "a b c d", "aaaaaaaaaa" * 30, "x " * 200, "\x1c \x00é́", passage]


@pytest.fixture(scope="module")
def texts():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    return rows.select("*", *(F.lit(c).alias(c) for c in CLASHES))


def by_id(df, *columns):
    return {r[0]: tuple(r[1:]) if len(columns) > 1 else r[1] for r in df.select("doc_id", *columns).collect()}


@pytest.mark.parametrize("frequent, family_bytes", [(repeats.FREQUENT, repeats.FAMILY_BYTES), (30, 0), (1, 1000)])
def test_repeats_match_a_search_of_every_passage(spark, docs, texts, monkeypatch, frequent, family_bytes):
    # Small bounds make some or all anchors take the shuffle, and start families anew within a task.
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    monkeypatch.setattr(repeats, "FAMILY_BYTES", family_bytes)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000" if family_bytes > 1000 else "3")
    length, places = 40, {}
    data = [(t or "").encode() for t in texts]
    for i, d in enumerate(data):
        for a in range(len(d) - length + 1):
            places.setdefault(d[a : a + length], []).append((i, a))
    covered = [bytearray(len(d)) for d in data]
    for found in places.values():
        for i, a in found if len(found) > 1 else []:
            covered[i][a : a + length] = b"\1" * length
    want = {i: bytes(b for b, c in zip(d, cover, strict=True) if not c) for i, (d, cover) in enumerate(zip(data, covered, strict=True))}
    assert any(map(any, covered))
    found = repeats.without_repeats(docs, length)
    assert {i: bytes(kept) for i, kept in by_id(found, "kept").items()} == want
    assert by_id(found, "removed") == {
        i: [(m.start(), m.end()) for m in re.finditer(b"\1+", bytes(cover))] for i, cover in enumerate(covered)
    }
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("n_words", [0, 6])
def test_a_line_said_over_and_over_gives_few_anchors(spark, n_words):
    # Made-up texts: a short line many times over, one letter many times over, and the line as often as a passage needs.
    line = " so it goes"
    texts = [f"one{line * 500}, end", f"two{line * 900}", "x" * 3000, f"six{line * 6}."]
    rows = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    found = repeats.anchored(rows, 40, n_words * repeats.CODE).groupBy("key", "by_word").count().collect()
    assert max(r["count"] for r in found) < 10
    left = by_id(repeats.without_repeats(rows.withColumnRenamed("key", "doc_id"), 40, as_text=True, n_words=n_words), "kept")
    assert left == {0: "one, end", 1: "two", 2: "", 3: "six."}


def test_repeats_as_text_hold_no_divided_characters(spark):
    # Made up: the second bytes of é and è differ, their first ones don't.
    rows = spark.createDataFrame([(1, "x" * 20 + "é"), (2, "x" * 20 + "è"), (3, "y")], "doc_id long, text string")
    assert by_id(repeats.without_repeats(rows, 21, as_text=True), "kept") == {1: "", 2: "", 3: "y"}


def test_repeats_by_words_match_a_search_of_every_passage(docs, texts):
    n, places = 6, {}
    found = [[m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", (t or "").encode())] for t in texts]
    for i, (spans, text) in enumerate(zip(found, texts, strict=True)):
        for a in range(len(spans) - n + 1):
            places.setdefault(tuple((text or "").encode()[b:e] for b, e in spans[a : a + n]), []).append((i, a))
    covered = [bytearray(len((t or "").encode())) for t in texts]
    for same in places.values():
        for i, a in same if len(same) > 1 else []:
            begin, end = found[i][a][0], found[i][a + n - 1][1]
            covered[i][begin:end] = b"\1" * (end - begin)
    got = by_id(repeats.without_repeats(docs, 10_000, n_words=n), "removed")
    assert got == {i: [m.span() for m in re.finditer(b"\1+", bytes(cover))] for i, cover in enumerate(covered)}


def test_the_corpus_loses_repeated_passages_of_over_fifty_words(spark, tmp_path):
    # Made-up passages, all below 400 bytes but the last, which has no blanks and is cut with those around it.
    dice = random.Random(2)
    word = lambda n: "".join(dice.choices("abcdefghij", k=n))
    more, fifty, unbroken = " ".join(word(4) for _ in range(51)), " ".join(word(4) for _ in range(50)), word(400)
    rows = [(i, f"{word(9)} {p} {word(9)}") for i, p in enumerate([more, more, fifty, fifty, unbroken, unbroken])]
    left = by_id(corpus_pipeline.no_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)), "text")
    assert [len(left[i].split()) for i in range(6)] == [2, 2, 52, 52, 1, 1]


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def least_joined(n, linked):
    component = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    return component


def test_near_copies_match_all_pairs(docs, texts):
    sets = [shingle_set(t) for t in texts]
    want = least_joined(len(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    found = by_id(near_copies.near_copies(docs), "n_shingles", "component_id", "kept")
    assert found == {i: (len(s), want[i], want[i] == i) for i, s in enumerate(sets)}


def test_near_vectors_match_all_pairs(spark):
    dice = np.random.default_rng(3)
    centres = dice.normal(size=(12, 16))
    vectors = [*(centres[dice.integers(12, size=200)] + dice.normal(size=(200, 16)) * dice.choice([0.02, 0.3], size=(200, 1)))]
    vectors = [v.tolist() for v in [*vectors, vectors[0], vectors[0] * 1e150]] + [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").withColumn("kept", F.lit("x"))
    fine = [np.array(v) / np.abs(v).max() if i < 202 else None for i, v in enumerate(vectors)]
    near = lambda a, b: fine[a] is not None and fine[b] is not None and fine[a] @ fine[b] >= 0.95 * np.linalg.norm(fine[a]) * np.linalg.norm(fine[b])
    want = least_joined(len(vectors), near)
    links = [sum(bool(near(a, b)) for b in range(len(vectors)) if a != b) for a in range(len(vectors))]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_vectors(rows).collect()}
    assert got == {i: (links[i], want[i], want[i] == i) for i in range(len(vectors))}


def test_token_ids_and_texts_are_those_of_the_library(docs, texts):
    library = Tokenizer.from_file(vocabulary_path())
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    ids = bpe.encode(docs, vocabulary_path())
    assert by_id(ids, "ids") == want
    assert by_id(bpe.decode(ids, vocabulary_path()), "text") == {i: library.decode(x, skip_special_tokens=False) for i, x in want.items()}


def test_packed_sequences_hold_every_token_once(docs, texts):
    library, capacity = Tokenizer.from_file(vocabulary_path()), 64
    rows = packing.pack(packing.token_pieces(docs, vocabulary_path(), capacity), capacity).collect()
    own, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, r.length) == (len(own.setdefault(r.doc_id, [])), len(ids))
        own[r.doc_id] += ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert own == {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= capacity
    # No packing needs fewer than all tokens divided by the capacity.
    assert len(sequences) <= 1.01 * sum(map(len, own.values())) / capacity + 1


FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def test_private_data_by_form_matches_plain_patterns(spark):
    # All of these are made up for the test.
    dice = random.Random(5)
    parts = ["a.b@c.de", "x@@y.z.", "@", "4111 1111 1111 1111", "4111111111111112", "+49 (30) 123-4567", "+1", "10.0.0.1", "999.1.1.1", "1.2.3.4.5.6.7.8", "0255.00.1.2", "é", " ", "-", ".", "7", "%"]
    rows = [(i, "".join(dice.choices(parts, k=12))) for i in range(400)] + [(400, None), (401, ""), (402, "1" * 100_000 + "@" * 1000)]
    fits = {
        "email": lambda m: True,
        "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d),
        "phone": lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15,
    }
    found = by_id(private_data.private_spans(spark.createDataFrame(rows, "doc_id long, text string")), "spans")
    for i, text in rows:
        if i != 402:
            want = [(m.start(), k, m.end()) for k, kind in enumerate(FORMS) for m in re.finditer(FORMS[kind], text or "") if fits[kind](m[0])]
            assert [(s.kind, s.start, s.end) for s in found[i] if s.kind != "id"] == [(list(FORMS)[k], a, b) for a, k, b in sorted(want)]


def test_labels_before_known_data_find_other_identifiers(spark):
    # Made-up contact lines: after a while the label gives away numbers that have no form of their own.
    rows = [(i, f"Call {i} today, contact no: +49 30 1234{i}67") for i in range(10, 20)] + [(1, "contact no: AB-778-12-9."), (2, "size: 12345678"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit("own"))
    found = private_data.without_private_data(docs)
    assert found.columns == docs.columns
    got = by_id(found, "text")
    assert (got[1], got[2], got[3], got[12]) == ("contact no: [id].", "size: 12345678", None, "Call 12 today, contact no: [phone]")


def test_exact_licence_phrases_are_found_at_their_places(spark):
    texts = ["The MIT License, mit-license mit", "x GNU General Public\nLicense v3", "general public", None, "", "mit", "é Apache  License"]
    docs = spark.createDataFrame([*enumerate(texts), (6, texts[6])], "doc_id long, text string").withColumn("places", F.lit(1))
    rows = licences.scan(docs).collect()
    assert len(rows) == 8
    got = {r.doc_id: (r.n_words, [(p.label, p.start) for p in r.places if p.exact]) for r in rows}
    assert got == {0: (6, [("mit", 1), ("mit", 3)]), 1: (6, [("gpl", 2)]), 2: (2, []), 3: (0, []), 4: (0, []), 5: (1, []), 6: (3, [("apache", 1)])}


def test_a_licence_text_with_a_word_put_in_is_one_place(spark):
    text = "so permission is hereby granted free of any charge to any person obtaining a copy"
    (place,) = licences.scan(spark.createDataFrame([(text,)], "text string")).first().places
    assert (place.label, place.start) == ("mit-text", 1) and place.cover >= licences.COVER


def test_sketches_tell_how_much_texts_share(spark):
    words = [f"w{i}" for i in range(4000)]
    texts = [" ".join(words), " ".join(words[:3000] + ["other"] * 1000), " ".join(words[:500]), "a b", "A  b", "", None, " ".join(words[::-1])]
    rows = sketches.with_sketch(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "text", "sketch").collect()
    pairs = spark.createDataFrame([(a.doc_id * 10 + b.doc_id, a.sketch, b.sketch) for a in rows for b in rows], "doc_id long, a array<long>, b array<long>")
    near = by_id(pairs.withColumn("near", sketches.likeness("a", "b")), "near")
    assert near[0] == near[34] == near[56] == near[2] == 1.0
    assert 0.9 <= near[1] <= 1 and near[7] == near[3] == near[5] == 0.0


def test_the_next_row_comes_from_the_whole_table(spark):
    ids = [*range(0, 3000, 7), 10**12, -5]
    rows = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    order = sorted(ids)
    assert by_id(sketches.with_next(rows, "doc_id", {"next": "text"}), "next") == {a: f"t{b}" for a, b in zip(order, order[1:] + order[:1], strict=True)}


def test_quality_scores_tell_held_out_documents_apart(spark, sf_dir):
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score(docs, quality.fit(docs, labels)).where(quality.held_out()).join(labels, "doc_id").where("quality is not null")
    rows = scored.select((F.col("score") >= 0.3).cast("int").alias("p"), "quality").collect()
    assert len(rows) > 50 and np.mean([r.p == r.quality for r in rows]) >= 0.9


def test_held_out_labels_do_not_change_the_model(spark, docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    turned = labels.withColumn("quality", F.when(quality.held_out(), 1 - F.col("quality")).otherwise(F.col("quality")))
    one, two = quality.fit(docs, labels), quality.fit(docs, turned)
    assert (one.weights == two.weights).all() and one.bias == two.bias


def test_stages_keep_columns_and_survive_odd_and_empty_tables(spark, docs, tmp_path):
    docs.select(F.col("doc_id"), F.lit(1).alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    sized = docs.withColumn("n_chars", F.length("text"))
    for rows in (sized, sized.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, rows, str(tmp_path))
            found = out.collect()
            if name != "packing":
                assert out.dtypes == rows.dtypes
                assert all(r.n_chars is None or r.n_chars == len(r.text) for r in found)


def test_no_stage_loses_a_clean_document(spark, tmp_path):
    dice = random.Random(1)
    texts = {i: " ".join("".join(dice.choices("abcdefghij", k=6)) for _ in range(80)) for i in range(50)}
    rows = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    for _, stage in corpus_pipeline.STAGES[1:4]:
        assert by_id(stage(spark, rows, str(tmp_path)), "text") == texts


def test_operators_take_empty_tables(spark, docs):
    none = docs.limit(0)
    for df in (
        repeats.without_repeats(none), near_copies.near_copies(none), private_data.private_spans(none), licences.scan(none),
        bpe.encode(none, vocabulary_path()), packing.pack(packing.token_pieces(none, vocabulary_path())),
        sketches.with_next(none, "doc_id", {"next": "text"}),
        near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
    ):
        assert df.collect() == []


def test_digest_of_a_decoded_text(spark, docs, tmp_path):
    from retailbooks.llm.queries import token_round_trip

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    empty = hashlib.sha256(b"").hexdigest()
    rows = {r.doc_id: r for r in token_round_trip(spark, os.fspath(tmp_path)).collect()}
    assert [r.ids_sha256 == r.decoded_sha256 == empty for r in rows.values() if r.n_tokens == 0]


def test_identifiers_found_behind_a_label_lead_to_further_labels(spark):
    # Made-up numbers: no value behind "member ref" has a form of its own, but four also stand behind "contact no".
    texts = [f"contact no: +49 30 1234{i}67" for i in range(10, 20)]
    texts += [f"{label}: AB-778-12-{i}" for label in ("contact no", "member ref") for i in range(4)]
    rows = [*enumerate(texts), (100, "member ref: ZX-901-44-7")]
    found = private_data.without_private_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert by_id(found, "text")[100] == "member ref: [id]"


def test_wording_without_a_sign_announces_identifiers(spark):
    # Made-up numbers.
    rows = [(i, f"Well, my passport number is +49 30 1234{i}67") for i in range(10, 20)]
    rows += [(1, "And my passport number is AB-778-12-9."), (2, "the size is 12345678")]
    got = by_id(private_data.without_private_data(spark.createDataFrame(rows, "doc_id long, text string")), "text")
    assert (got[1], got[2]) == ("And my passport number is [id].", "the size is 12345678")


def test_one_pair_of_words_again_and_again_is_no_licence(spark):
    rows = spark.createDataFrame([("under the " * 6,), ("licensed under the under the apache",)], "text string")
    assert [[(p.label, p.cover) for p in r.places if p.label == "apache-2.0"] for r in licences.scan(rows).collect()] == [[], [("apache-2.0", 3 / 7)]]


def test_uneven_numbers_are_dealt_to_even_blocks(spark):
    ids = [*range(3000), *range(10**9, 10**9 + 3000), 10**15]
    blocks = sketches.with_block(spark.createDataFrame([(i,) for i in ids], "doc_id long"), "doc_id", "block")
    assert blocks.groupBy("block").count().agg(F.max("count")).first()[0] <= 2 * sketches.BLOCK_ROWS


def test_repeated_documents_and_labels_do_not_change_the_model(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    one, two = quality.fit(docs, labels), quality.fit(docs.union(docs).union(docs), labels.union(labels))
    assert (one.weights == two.weights).all() and one.bias == two.bias


def test_texts_without_words_and_with_separators_encode_like_the_library(spark):
    # Made up: a slice of blanks only, and separators that the vocabulary's pattern keeps in words beside white space at the ends.
    for texts in ([" \t ", "\n"], [" a\x1cb new words ", "\x1d \x1e more\x1f\n", "then others", "\x1c"]):
        rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
        library = Tokenizer.from_file(vocabulary_path())
        want = {i: library.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)}
        assert by_id(bpe.encode(rows, vocabulary_path()), "ids") == want
        pieces = packing.token_pieces(rows, vocabulary_path())
        assert by_id(pieces, "length") == {i: len(ids) + 1 for i, ids in want.items()}


def test_merged_sketches_still_tell_what_they_hold(spark):
    dice = random.Random(4)
    text = lambda n: " ".join("".join(dice.choices("abcdefg", k=6)) for _ in range(n))
    long, short, other = text(2000), text(40), text(40)
    rows = spark.createDataFrame([(f"{long} {short}", short, other)], "long string, short string, other string")
    for name in ("long", "short", "other"):
        rows = sketches.with_sketch(rows, name, f"{name}_sketch")
    rows = rows.withColumn("both", sketches.merged("long_sketch", "other_sketch")).withColumn("shorts", sketches.merged("short_sketch", "other_sketch"))
    pairs = [("short_sketch", "both"), ("other_sketch", "both"), ("short_sketch", "shorts"), ("long_sketch", "both"), ("short_sketch", "other_sketch")]
    assert list(rows.select(*(sketches.likeness(a, b) for a, b in pairs)).first()) == [1, 1, 1, 1, 0]


def test_next_rows_with_clashing_names(spark):
    names = ["of", "first", "behind", "to", "next_tie", "after"]
    rows = spark.createDataFrame([(i, f"t{i}") for i in range(700)], "doc_id int, text string").select("*", *(F.lit("x").alias(c) for c in names))
    found = sketches.with_next(rows, "doc_id", {"after": "text"})
    assert by_id(found, "after") == {i: f"t{(i + 1) % 700}" for i in range(700)}
    assert found.columns == [*rows.columns[:-1], "after"]
