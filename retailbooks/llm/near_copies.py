"""Near-duplicate documents by HyperMinHash.

Each distinct word shingle falls into one of REGISTERS buckets by its hash. A bucket keeps its smallest
hash as a count of leading zeros and a few bits after them; a bucket that no shingle falls into takes
the smallest under a hash of its own instead. Texts that agree in all registers of a band meet in one
group. Their similarity is estimated from equal registers, less those that are equal by chance, and
confirmed on the full shingle sets.

Groups don't give out their pairs. A search from one text to those like it, and on from these, joins a
group with few comparisons and reports one link for each text. The registers are searched first, which
gives clusters that hold every true link. Each cluster is then searched on the full shingle sets.
Groups and clusters too large for one task are dealt to pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from retailbooks.llm.graphs import components
from retailbooks.llm.rolling import LOWER, Rolling, flat, mix, words
from retailbooks.llm.stages import stored
from retailbooks.llm.texts import free_name, map_texts, with_row_key

SHINGLE_WORDS = 5
REGISTERS = 128
BAND = 4
MANTISSA_BITS = 10
#: Chance that registers of unrelated texts are equal: same leading zeros (1/3) and same mantissa.
CHANCE = 2.0**-MANTISSA_BITS / 3
#: Pairs whose estimate lies so many standard errors below the threshold are not compared in full.
ERRORS = 5
#: What one task searches at once: texts by their registers, and shingles of full sets.
BLOCK_ROWS, BLOCK_SHINGLES = 8192, 1 << 22

_SEEDS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) << np.uint64(20))


def shingles(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text. With fewer than five words, all of them are one shingle."""
    data, starts = flat(texts)
    begins, ends = words(data)
    word = Rolling(LOWER[data]).between(begins, ends)
    factor = [np.uint64(pow(0xD1342543DE82EF95, k, 1 << 64)) for k in range(SHINGLE_WORDS)]
    last = max(0, len(word) - SHINGLE_WORDS + 1)
    grams = mix(sum((word[k : k + last] * f for k, f in enumerate(factor)), np.zeros(last, np.uint64)))
    owner = np.searchsorted(begins, starts)
    for a, b in zip(owner[:-1], owner[1:], strict=True):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(grams[a : b - SHINGLE_WORDS + 1])
        else:
            yield mix((word[a:b] * np.array(factor[: b - a], np.uint64)).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a)) if b > a else grams[:0]


def registers(hashes: np.ndarray) -> np.ndarray:
    """The compressed registers of a set of shingle hashes that is not empty."""
    shift = np.uint64(64 - (REGISTERS.bit_length() - 1))
    bucket, rest = (hashes >> shift).astype(np.int64), hashes << (np.uint64(64) - shift)
    # Hashes are sorted, so the first of each bucket is its smallest.
    filled, first = np.unique(bucket, return_index=True)
    least = np.empty(REGISTERS, np.uint64)
    least[filled] = rest[first]
    empty = np.ones(REGISTERS, bool)
    empty[filled] = False
    spare = np.flatnonzero(empty)
    for i in range(0, len(spare), max(1, (1 << 20) // len(hashes))):
        part = spare[i : i + max(1, (1 << 20) // len(hashes))]
        least[part] = mix(hashes[None, :] ^ _SEEDS[part, None]).min(axis=1)
    zeros = np.minimum(63 - np.floor(np.log2(np.maximum(least >> np.uint64(11), np.uint64(1)).astype(float))) - 11, 52).astype(np.uint64)
    mantissa = (least << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    return ((zeros << np.uint64(MANTISSA_BITS)) | mantissa).astype("<u2")


def _signatures(texts: pa.Array) -> list[pa.Array]:
    rows = []
    for found in shingles(texts):
        known = found if len(found) else np.zeros(1, np.uint64)
        digest = [int(mix(known + np.uint64(k)).sum(dtype=np.uint64).astype(np.int64)) for k in (1, 2)]
        rows.append((len(found), *digest, registers(known).tobytes()))
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    return [*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())]


SIGNATURE = StructType().add("n_shingles", LongType()).add("digest_1", LongType()).add("digest_2", LongType()).add("registers", BinaryType())


def _dealt(rows: DataFrame, group: str, size: str, most: int) -> DataFrame:
    """Every row with the number `block` of what is searched together: its group, or pairs of parts of it where `size` exceeds `most`."""
    parts = F.ceil(F.col(size) / most).cast("int")
    own = F.pmod(F.xxhash64("node"), parts)
    others = F.filter(F.sequence(F.lit(0), parts - 1), lambda o: (parts == 1) | (o != own))
    blocks = F.transform(others, lambda o: F.xxhash64(F.col(group), F.least(own, o), F.greatest(own, o)))
    return rows.withColumn("block", F.explode(blocks)).drop(group, size)


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one block after another, from batches in order of `block`."""
    held = []
    for batch in batches:
        edges = np.flatnonzero(np.diff(batch.column("block").to_numpy())) + 1
        for start, end in zip([0, *edges], [*edges, len(batch)], strict=True):
            part = batch.slice(start, end - start)
            if held and held[0].column("block")[0] != part.column("block")[0]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def search(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links (place, first place) that join what belongs together among n rows. near(x, rest) tells which of `rest` are like x."""
    links, rest, first, waiting = [], np.arange(1, n), 0, [0]
    while len(rest):
        if not waiting:
            first, rest = int(rest[0]), rest[1:]
            waiting = [first]
            continue
        like = near(waiting.pop(), rest)
        found = rest[like].tolist()
        links += [(x, first) for x in found]
        waiting += found
        rest = rest[~like]
    return links


def like_registers(table: pa.Table, threshold: float) -> Callable[[int, np.ndarray], np.ndarray]:
    """Compares rows by set sizes and estimated similarity, ERRORS standard errors below the threshold."""
    least = threshold - ERRORS * (threshold * (1 - threshold) / REGISTERS) ** 0.5
    sizes = table.column("n_shingles").to_numpy()
    known = np.frombuffer(b"".join(table.column("registers").to_pylist()), "<u2").reshape(-1, REGISTERS)

    def near(x: int, rest: np.ndarray) -> np.ndarray:
        equal = (known[rest] == known[x]).mean(axis=1)
        fits = np.minimum(sizes[rest], sizes[x]) >= threshold * np.maximum(sizes[rest], sizes[x])
        return fits & ((equal - CHANCE) / (1 - CHANCE) >= least)

    return near


def like_sets(table: pa.Table, threshold: float) -> Callable[[int, np.ndarray], np.ndarray]:
    """Compares rows by their full shingle sets."""
    sets = [np.frombuffer(h, np.uint64) for h in table.column("hashes").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    marked = np.zeros(len(numbers), bool)

    def near(x: int, rest: np.ndarray) -> np.ndarray:
        own = numbers[ends[x] - sizes[x] : ends[x]]
        marked[own] = True
        shared = np.array([np.count_nonzero(marked[numbers[ends[r] - sizes[r] : ends[r]]]) for r in rest.tolist()])
        marked[own] = False
        return 100 * shared >= round(100 * threshold) * (sizes[rest] + sizes[x] - shared)

    return near


def _links(blocks: DataFrame, like: Callable[[pa.Table, float], Callable], threshold: float) -> DataFrame:
    """(a, b): links that join the nodes of each block as far as `like` finds them alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_blocks(batches):
            links = np.array(search(len(table), like(table, threshold)), np.int64).reshape(-1, 2)
            node = table.column("node").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(node[links[:, 0]]), pa.array(node[links[:, 1]])], names=["a", "b"])

    return blocks.repartition("block").sortWithinPartitions("block", "node").mapInArrow(run, "a long, b long")


def _hashes(texts: pa.Array) -> list[pa.Array]:
    return [pa.array([found.tobytes() for found in shingles(texts)], pa.binary())]


def near_copies(docs: DataFrame, percent: int = 75, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row without its text, with n_shingles, component_id and kept.

    Texts are linked when their sets of distinct five-word shingles share at least `percent` of their
    union. component_id is the least id that a row is joined to by links, its own included. Of each
    component one row with that id is kept. Null texts and texts without words have no shingles and no
    links, and are kept. Rows with equal ids count as texts of their own; a null id is less than others.
    Columns already called like the new ones are replaced.
    """
    docs = docs.drop("n_shingles", "component_id", "kept")
    rest = free_name(docs, "near_rest")
    rows = with_row_key(docs, free_name(docs, "key")).select(
        F.struct(*(c for c in docs.columns if c != text)).alias(rest),
        F.col(free_name(docs, "key")).alias("key"),
        F.col(doc_id).alias("id"),
        F.xxhash64(text).alias("hash"),
        F.col(text).alias("text"),
    )
    signed = stored(map_texts(rows, "text", SIGNATURE, _signatures))

    # Texts with equal sets are one node, named after one of their rows.
    digest = ["n_shingles", "digest_1", "digest_2"]
    least = F.min(F.struct("id", "key", "hash")).alias("least")
    nodes = signed.where("n_shingles > 0").groupBy(*digest).agg(least, F.first("registers").alias("registers"))
    nodes = stored(nodes.withColumn("node", F.col("least.key")))

    bytes_ = 2 * BAND
    part = lambda i: F.xxhash64(i, F.substring("registers", i * bytes_ + 1, F.lit(bytes_)))
    banded = nodes.select("node", F.explode(F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), part)).alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = banded.join(shared, "band").join(nodes.select("node", "n_shingles", "registers"), "node")
    likely = stored(_links(_dealt(members, "band", "n", BLOCK_ROWS), like_registers, percent / 100))
    joined = None
    if not likely.isEmpty():
        clusters = components(likely).join(nodes.select("node", "n_shingles", "least.id", "least.hash"), "node")
        total = clusters.groupBy("component").agg(F.sum("n_shingles").alias("n"))
        wanted = clusters.join(total, "component").select("component", "n", "node", F.col("id").alias("wanted_id"), "hash")
        # A node's text is found by its id and hash; rows alike repeat a node, which changes nothing.
        texts = rows.select("id", "hash", "text").join(wanted.hint("merge"), "hash").where(F.col("id").eqNullSafe(F.col("wanted_id")))
        sets = map_texts(texts.select("component", "n", "node", "text"), "text", StructType().add("hashes", BinaryType()), _hashes)
        links = stored(_links(_dealt(sets, "component", "n", BLOCK_SHINGLES), like_sets, percent / 100))
        joined = None if links.isEmpty() else components(links)

    named = nodes.select(*digest, "node", "least")
    if joined is not None:
        whole = named.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
        lowest = whole.groupBy("component").agg(F.min("least").alias("lowest"))
        named = whole.join(lowest, "component").select(*digest, F.col("lowest").alias("least"))
    final = signed.join(stored(named.select(*digest, "least")), digest, "left")
    alone = F.col("least").isNull()
    return final.select(
        f"{rest}.*",
        "n_shingles",
        F.when(alone, F.col("id")).otherwise(F.col("least.id")).alias("component_id"),
        (alone | (F.col("least.key") == F.col("key"))).alias("kept"),
    )
