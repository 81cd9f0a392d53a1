"""Near-duplicate embeddings by a tiled comparison in PCA order.

Vectors are brought to length one and turned so that the directions of greatest variance come first.
Two blocks of vectors are compared on those leading dimensions. What the others can add is at most the
product of the lengths left over, so most pairs are given up there; the rest are compared in full.
Each pair of blocks reports how many links a vector has and what it is joined to, not the links themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailbooks.llm.graphs import components
from retailbooks.llm.stages import stored
from retailbooks.llm.texts import free_name, with_row_key

#: Vectors of a block; every two blocks are compared in a task of their own, tile by tile.
BLOCK_ROWS, TILE_ROWS = 4096, 1024
#: Share of the variance that the leading dimensions hold.
LEADING_SHARE = 0.3


def _unit(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of length one in double precision."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(flat), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(nodes: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """The axes of greatest variance of vectors with `size` components, greatest first, and how many of them lead."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = _unit(batch.column("vector"))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["at", "value"])

    sums = nodes.select("vector").mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    matrix = np.zeros(size * size)
    for at, value in sums.collect():
        matrix[at] = value
    variance, axes = np.linalg.eigh(matrix.reshape(size, size))
    share = np.cumsum(variance[::-1]) / max(variance.sum(), 1e-300)
    return axes[:, ::-1], int(np.searchsorted(share, LEADING_SHARE)) + 1


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give both ends of every link the same label: the least of what they are joined to."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels != labels[labels]).any():
            labels[:] = labels[labels]


def compare(left: np.ndarray, right: np.ndarray, axes: np.ndarray, leading: int, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places (in left, in right) of all pairs with a cosine of at least `least`, tile by tile."""

    def bounds(rows: np.ndarray) -> np.ndarray:
        head = rows @ axes[:, :leading]
        rest = np.sqrt(np.maximum(0.0, 1.0 - (head * head).sum(axis=1, keepdims=True)))
        return np.hstack([head, rest]).astype(np.float32)

    a, b = bounds(left), bounds(right)
    for i in range(0, len(left), TILE_ROWS):
        for j in range(0, len(right), TILE_ROWS):
            # The product of the lengths left over is one more dimension. Single precision errs by far less than the margin.
            x, y = np.nonzero(a[i : i + TILE_ROWS] @ b[j : j + TILE_ROWS].T >= least - 1e-4)
            for k in range(0, len(x), 1 << 16):
                p, q = x[k : k + (1 << 16)] + i, y[k : k + (1 << 16)] + j
                near = np.einsum("ij,ij->i", left[p], right[q]) >= least
                yield p[near], q[near]


def _links(nodes: DataFrame, size: int, least: float) -> DataFrame:
    """(node, links, low): for each pair of blocks how many vectors a node is linked to, and the least node it is joined to there."""
    axes, leading = principal_axes(nodes, size)
    blocks = -(-nodes.count() // BLOCK_ROWS)
    block = F.pmod(F.xxhash64("node"), F.lit(blocks))
    others = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda o: F.struct(F.least("block", o).alias("one"), F.greatest("block", o).alias("two")))
    dealt = nodes.withColumn("block", block).select("node", "copies", "vector", "block", F.explode(others).alias("pair")).select("*", "pair.*").drop("pair")

    def run(table: pa.Table) -> pa.Table:
        one, two = table.column("one")[0].as_py(), table.column("two")[0].as_py()
        table = table.sort_by("node")
        own, node = table.column("block").to_numpy(), table.column("node").to_numpy()
        copies, rows = table.column("copies").to_numpy(), _unit(table.column("vector"))
        left, right = np.flatnonzero(own == one), np.flatnonzero(own == two)
        links, labels = np.zeros(len(node), np.int64), np.arange(len(node))
        for p, q in compare(rows[left], rows[right], axes, leading, least):
            a, b = left[p], right[q]
            a, b = a[a != b], b[a != b]
            np.add.at(links, a, copies[b])
            if one != two:
                np.add.at(links, b, copies[a])
            _join(labels, a, b)
        found = links > 0
        return pa.table({"node": node[found], "links": links[found], "low": node[labels[found]]})

    return dealt.groupBy("one", "two").applyInArrow(run, "node long, links long, low long")


def near_vectors(df: DataFrame, least: float = 0.95, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Every row without its vector, with n_links, component_id and kept.

    Vectors are linked when their cosine, in double precision, is at least `least`. n_links counts the
    other rows linked directly, component_id is the least id that a row is joined to by links, its own
    included, and kept marks the rows whose id that is. Vectors that are null, empty or zero or hold null
    or non-finite components have no links, nor have vectors of different sizes with each other. Rows with equal ids
    count as vectors of their own. Columns already called like the new ones are replaced.
    """
    df = df.drop("n_links", "component_id", "kept")
    rest, key = free_name(df, "vector_rest"), free_name(df, "vector_key")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(vector, lambda x: x != 0)
    values = F.transform(vector, lambda x: x.cast("double") + F.lit(0.0))
    rows = with_row_key(df, key).select(
        F.struct(*(c for c in df.columns if c != vector)).alias(rest),
        F.col(key).alias("key"),
        F.col(vec_id).alias("id"),
        F.when(F.coalesce(fine, F.lit(False)), values).alias("vector"),
    )
    # Equal vectors are one node.
    nodes = rows.where(F.col("vector").isNotNull()).groupBy("vector").agg(
        F.min("key").alias("node"), F.min("id").alias("least"), F.count("*").alias("copies")
    )
    nodes = stored(nodes.withColumn("size", F.size("vector")))
    links = None
    for (size,) in nodes.select("size").distinct().orderBy("size").collect():
        own = _links(nodes.where(F.col("size") == size), size, least)
        links = own if links is None else links.unionByName(own)
    named = nodes.select("vector", "copies", "least", F.lit(0).cast("long").alias("links"))
    if links is not None:
        links = stored(links)
        joined = components(links.select(F.col("node").alias("a"), F.col("low").alias("b")))
        counted = nodes.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(joined, "node", "left")
        counted = counted.withColumn("component", F.coalesce("component", "node"))
        lowest = counted.groupBy("component").agg(F.min("least").alias("lowest"))
        named = counted.join(lowest, "component").select("vector", "copies", F.col("lowest").alias("least"), F.coalesce("links", F.lit(0)).alias("links"))
    final = rows.join(stored(named), "vector", "left")
    component = F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("least"))
    return final.select(
        f"{rest}.*",
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
