"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed share of the hash range. Sketches of parts can thus be
merged, and two sketches tell how much of the smaller text the larger one contains, however unequal
they are. Short texts keep all their hashes; against a long text only those below the threshold count.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailbooks.llm.texts import free_name

SHINGLE_WORDS = 5
#: A long text keeps one in so many of its shingle hashes: those below LIMIT.
SCALE = 4
LIMIT = -(1 << 63) + (1 << 64) // SCALE
#: Texts with fewer distinct shingles keep them all.
SHORT = 100
#: Documents that are put in order together, and the most such blocks; larger inputs have larger blocks.
BLOCK_ROWS, MOST_BLOCKS = 256, 1 << 15
SPACES = "[\\x20\\x09-\\x0D]+"


def _below(hashes: Column) -> Column:
    return F.filter(hashes, lambda h: h < LIMIT)


def with_sketch(df: DataFrame, text: str, into: str) -> DataFrame:
    """Every row with the sorted distinct shingle hashes that its text keeps.

    Texts are compared in lower case. A text of fewer than five words is one shingle; one without
    words, or null, has none. A column that is already called `into` is replaced.
    """
    words, hashes = free_name(df, "sketch_words"), free_name(df, "sketch_hashes")
    # The last hashes are cut short by the end of the text: shingles of their own only where there are no others.
    n = F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.least(F.size(words), F.lit(1)))
    gram = lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, SHINGLE_WORDS)))
    return (
        df.withColumn(words, F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACES), ""))
        .withColumn(hashes, F.array_sort(F.array_distinct(F.slice(F.transform(words, gram), 1, n))))
        .withColumn(into, F.when(F.size(hashes) < SHORT, F.col(hashes)).otherwise(_below(F.col(hashes))))
        .drop(words, hashes)
    )


def likeness(a: str, b: str) -> Column:
    """How much of the smaller text the other contains, by their sketches: 0 to 1.

    Equal sketches have 1, also two empty ones; an empty one and another have 0.
    """
    # Only sketches of short texts reach beyond the threshold; unless both do, what lies below it is compared.
    both_whole = (F.array_max(a) >= LIMIT) & (F.array_max(b) >= LIMIT)
    left, right = (F.when(both_whole, F.col(x)).otherwise(_below(F.col(x))) for x in (a, b))
    least = F.least(F.size(left), F.size(right))
    share = F.when(least > 0, F.size(F.array_intersect(left, right)) / least).otherwise(0.0)
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(F.coalesce(share, F.lit(0.0)))


def merged(a: str, b: str) -> Column:
    """The sketch of two texts together. It keeps all hashes only where both sketches do, else those below the threshold."""
    union = F.array_sort(F.array_union(a, b))
    both_whole = (F.array_max(a) >= LIMIT) & (F.array_max(b) >= LIMIT)
    whole = both_whole | (F.size(a) == 0) | (F.size(b) == 0)
    return F.when(F.coalesce(whole, F.lit(False)), union).otherwise(_below(union))


def shown(sketch: str) -> Column:
    """A sketch as text: its hashes in hexadecimal, in order."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.hex(h))), "")


def with_block(df: DataFrame, order: str, into: str) -> DataFrame:
    """Every row with the number of its block: about equally many rows in each, however the numbers `order` are spread.

    Blocks follow the order of the numbers, nulls first. Rows with equal numbers share a block.
    """
    number = free_name(df, "block_number")
    numbers = df.select(F.col(order).cast("double").alias(number))
    blocks = min(-(-numbers.count() // BLOCK_ROWS), MOST_BLOCKS) or 1
    borders = numbers.approxQuantile(number, [i / blocks for i in range(1, blocks)], 0.5 / blocks) if blocks > 1 else []
    infinite = float("inf")
    cut = Bucketizer(splits=sorted({-infinite, 0.0, *borders, infinite}), inputCol=number, outputCol=into, handleInvalid="keep")
    return cut.transform(df.withColumn(number, F.coalesce(F.col(order).cast("double"), F.lit(-infinite)))).drop(number)


def with_next(df: DataFrame, order: str, values: dict[str, str], ties: list[str] | None = None) -> DataFrame:
    """Every row with values of the next one by the number `order`; after the last comes the first.

    `values` maps new columns to those they are taken from. Rows are put in order in blocks of
    about equally many, each with a copy of the next block's first row. Null numbers come first; rows with
    equal numbers stand in the order of a hash of the columns `ties`, by default those of `values`. New columns
    replace those that are already called like them.
    """
    known = df
    df = df.select(*(F.col(c).alias(f"own_{i}") for i, c in enumerate(df.columns)))
    own = {c: f"own_{i}" for i, c in enumerate(known.columns)}
    order, taken = own[order], {new: own[c] for new, c in values.items()}
    found = _with_next(df, order, {f"new_{i}": c for i, c in enumerate(taken.values())}, [own[c] for c in ties or values.values()])
    added = {new: f"new_{i}" for i, new in enumerate(taken)}
    return found.select(*(F.col(own[c]).alias(c) for c in known.columns if c not in added), *(F.col(c).alias(new) for new, c in added.items()))


def _with_next(df: DataFrame, order: str, values: dict[str, str], ties: list[str]) -> DataFrame:
    """As `with_next`, for columns whose names don't clash with those used here."""
    tie, block, copy = "next_tie", "next_block", "next_copy"
    rows = with_block(df, order, block).withColumn(tie, F.xxhash64(*ties))
    place = F.struct(F.col(order), F.col(tie))
    firsts = rows.groupBy(block).agg(F.min(place).alias("first"))
    ring = Window.orderBy(block)
    everywhere = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Of each block the first row, to be copied behind the last row of the block before it: at most MOST_BLOCKS + 2 rows.
    copies = firsts.select(
        F.col(block).alias("of"), "first", F.coalesce(F.lag(block).over(ring), F.last(block).over(everywhere)).alias("behind")
    )
    same = (F.col(block) == F.col("of")) & F.col("first").eqNullSafe(place)
    placed = rows.join(F.broadcast(copies), same, "left")
    to = F.array(F.struct(F.col(block), F.lit(False).alias(copy)), F.struct(F.col("behind").alias(block), F.lit(True).alias(copy)))
    dealt = placed.select(*df.columns, tie, F.explode(F.filter(to, lambda t: t[block].isNotNull())).alias("to"))
    dealt = dealt.select(*df.columns, tie, "to.*")
    along = Window.partitionBy(block).orderBy(copy, order, tie)
    ahead = dealt.select(*df.columns, copy, *(F.lead(c).over(along).alias(new) for new, c in values.items()))
    return ahead.where(~F.col(copy)).drop(copy)
