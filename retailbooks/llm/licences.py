"""Licence scan: diagonal voting of rolling word k-grams against licence phrases.

Every k words in a row are hashed and joined to the places of the same k words in the phrases. Hits of
one phrase that lie on the same diagonal (word number in the text less word number in the phrase) vote
for one place; neighbouring diagonals are merged, so that a word put in or left out does not split a
place. Each place is then verified by how many different k-grams of the phrase it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailbooks.llm.texts import free_name, with_row_key

#: Words of a k-gram.
GRAM = 2
#: Phrases whose words must stand in a row, each with its label.
EXACT = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Phrases that count when most of their k-grams are found near each other, each with its label. One bit of a
#: long number stands for each k-gram, so a phrase has 64 at most.
SIMILAR = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit-text",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-text",
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "this source code form is subject to the terms of the mozilla public license": "mpl-text",
}
#: Least share of a similar phrase's k-grams at one place.
COVER = 0.75
#: Diagonals that are at most so many words apart belong to one place.
DRIFT = 2

NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text in lower case: runs of letters, digits and all characters outside ASCII."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_A_WORD), "")


def grams_of(words: Column) -> Column:
    """The hash of every GRAM words in a row, in order; the last ones, cut short by the end, match nothing."""
    return F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, GRAM))))


def phrase_grams(spark: SparkSession) -> DataFrame:
    """The k-grams of all phrases: a fixed list of a few dozen rows."""
    phrases = [(p, label, True) for p, label in EXACT.items()] + [(p, label, False) for p, label in SIMILAR.items()]
    rows = spark.createDataFrame(phrases, "phrase string, label string, exact boolean").withColumn("words", words_of(F.col("phrase")))
    grams = rows.withColumn("n_grams", F.size("words") - GRAM + 1).select("*", F.posexplode(grams_of(F.col("words"))).alias("place", "gram"))
    return grams.where(F.col("place") < F.col("n_grams")).drop("words")


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row without its text, with n_words and what licences its text names.

    places: array of (label, exact, start, cover), one for each place of a phrase, from word `start` on
    and holding the share `cover` of the phrase's k-grams; exact phrases have places only with all of
    them, others with two at least. Null and empty texts have no words and no places. Equal rows stay rows of their own. Columns
    of the input that are called n_words or places are replaced.
    """
    rows = docs.drop("n_words", "places")
    key, others = free_name(rows, "scan_key"), free_name(rows, "scan_row")
    rest = F.struct(*(c for c in rows.columns if c != text)).alias(others)
    read = with_row_key(rows, key).select(key, rest, words_of(F.col(text)).alias("words"))
    # A first entry that a row of its own among the phrases meets keeps texts without any hit.
    every = F.concat(F.array(F.lit(0).cast("bigint")), grams_of(F.col("words")))
    placed = read.select(key, others, F.size("words").alias("n_words"), F.posexplode(every).alias("at", "gram"))
    phrases = phrase_grams(docs.sparkSession)
    kept = phrases.sparkSession.range(1).select(
        *(F.lit(0 if c == "gram" else None).cast(kind).alias(c) for c, kind in phrases.dtypes)
    )
    hits = placed.join(F.broadcast(phrases.unionByName(kept)), "gram")
    hits = hits.withColumn("diagonal", F.col("at") - 1 - F.col("place"))
    row = [key, others, "n_words"]
    phrase = ["phrase", "label", "exact", "n_grams"]
    votes = hits.groupBy(*row, *phrase, "diagonal").agg(F.expr("bit_or(shiftleft(1L, place))").alias("held"))
    along = Window.partitionBy(key, "phrase").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -(DRIFT + 1)).over(along) > DRIFT)
    merged = votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("group", F.sum("apart").over(along))
    found = merged.groupBy(*row, *phrase, "group").agg(F.min("diagonal").alias("start"), F.bit_count(F.bit_or("held")).alias("votes"))
    cover = F.col("votes") / F.col("n_grams")
    # One common pair of words alone, such as "of the", is no trace of a longer phrase.
    whole = F.col("phrase").isNotNull() & F.when(F.col("exact"), cover == 1).otherwise(F.col("votes") > 1)
    place = F.when(whole, F.struct("label", "exact", F.col("start").cast("long").alias("start"), cover.alias("cover")))
    return found.groupBy(*row).agg(F.array_sort(F.collect_list(place)).alias("places")).select(f"{others}.*", "n_words", "places")
