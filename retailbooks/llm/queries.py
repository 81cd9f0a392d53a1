"""The text operators applied to whole tables, with digests in place of long results."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailbooks.llm import archives, bpe, divergence, infilling, licences, near_copies, near_vectors, packing, private_data, quality, repeats, sketches
from retailbooks.llm.stages import shared_folder
from retailbooks.llm.texts import read_table


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many tokens its text has, and digests of the ids and of the text decoded from them."""
    path = vocabulary_path()
    ids = bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), path)
    shown = ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        "ids",
    )
    return bpe.decode(shown, path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Per document: whether it was held out from training, its quality score, and 1 from the threshold on, else 0."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit(docs, read_table(spark, folder, "labels"))
    scored = quality.score(docs, model).select("doc_id", quality.held_out().alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def packed_pieces(spark: SparkSession, folder: str, capacity: int = 4096) -> DataFrame:
    """Per piece of a document: where it stands among packed sequences of `capacity` tokens, and a checksum of its ids."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    sets = -(-docs.count() // packing.SET_ROWS) or 1
    pieces = packing.token_pieces(docs, vocabulary_path(), capacity)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity, sets=sets)


def licence_places(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, the places of exact licence phrases, all licence labels, and how much of a phrase its best place holds."""
    found = licences.scan(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("places", lambda p: p.exact)
    sure = F.filter("places", lambda p: p.exact | (p.cover >= licences.COVER))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p.label))), ",")
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda p: p.start)).alias("first_word"),
        F.array_max(F.transform(base, lambda p: p.start)).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(sure).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p.cover)), F.lit(0.0)).alias("score"),
    )


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint and how like it is to that of an edited copy and to the next document's.

    The edited copy ends with the beginning of the next document, by doc_id, in place of its last quarter.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = sketches.with_next(sketches.with_sketch(docs, "text", "own"), "doc_id", {"next_text": "text", "next": "own"}, ties=["text"])
    n, quarter = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter))
    rows = sketches.with_sketch(paired.withColumn("edited_text", edited), "edited_text", "edited")
    return rows.select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
        sketches.shown("own").alias("fingerprint"),
        sketches.shown("edited").alias("edited_fingerprint"),
        sketches.likeness("own", "edited").alias("near_edited"),
        sketches.likeness("own", "next").alias("near_next"),
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its distinct shingles and the least doc_id among the near copies that it is joined to."""
    found = near_copies.near_copies(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding: how many others point the same way, and the least vec_id among those that it is joined to."""
    return near_vectors.near_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))


def texts_without_repeats(spark: SparkSession, folder: str, n_words: int = 51) -> DataFrame:
    """Per document: the bytes and runs of bytes removed as repeats of 400 bytes or more, and a digest of what is left.

    n_passages counts the stretches of `n_words` words or more that stand in several places. They stay in the text
    unless they have 400 bytes.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = repeats.without_repeats(docs, n_words=n_words, cut_words=False)
    lengths = F.transform("removed", lambda r: r.end - r.start)
    return found.select(
        "doc_id",
        "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.size("passages").cast("long").alias("n_passages"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many spans of personal data it has by kind, all of them, and a digest of those found by form."""
    found = private_data.private_spans(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    by_form = F.filter("spans", lambda s: s.kind != "id")
    return found.select(
        "doc_id",
        *(count(kind) for kind in private_data.KINDS if kind != "id"),
        F.sha2(listed(by_form), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count("id"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: size and digest of its html, and whether its archive record holds it or refers to a copy's.

    The pages are written into archives in the shared folder first, and every value is read back from there.
    """
    path = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    archives.write_archives(read_table(spark, folder, "pages"), path)
    number = lambda c: F.nullif(c, F.lit("")).cast("long").alias(c)
    return archives.read_archives(spark, path).select(number("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to"))


def infilled_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how it was cut for infilling, and digests of the sample and of the text rebuilt from it."""
    found = infilling.fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored(), 256).alias("restored_sha256"),
    )


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the wording of each source lies from every other of its language, and the terms that set it apart."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))
