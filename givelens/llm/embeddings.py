"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors of cosine ``c`` are ``sqrt(2 - 2c)`` apart, and no further on any
axes at right angles. So vectors are sorted by their grid cells on the leading
principal axes and cut into blocks; blocks that are further apart on these axes
can't hold a link and never meet. Blocks that may are joined by halving both
sequences again and again, each time skipping intervals that are too far apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givelens.llm.components import connected_components, dealt
from givelens.llm.groups import merge, whole_cells
from givelens.session import checkpoint_root
from givelens.sources.tables import read_table

MIN_COSINE = 0.98
#: Principal axes that order the grid.
AXES = 6
#: Vectors in a block, and in an interval that is compared without halving it.
BLOCK_ROWS = 1024
INTERVAL_ROWS = 128


def unit_matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Unit vectors in double precision, with zeros up to ``size``."""
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), size))
    matrix[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, size: int, count: int) -> np.ndarray:
    """The leading axes of all unit vectors, as columns.

    Each task sums up the products of components; only their totals, one for
    each pair of components, come to the driver.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            unit = unit_matrix(batch.column(0), size)
            total += unit.T @ unit
        at = np.arange(size * size)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], names=["at", "value"])

    summed = vectors.select("vector").mapInArrow(products, "at long, value double").groupBy("at").agg(F.sum("value"))
    total = np.zeros(size * size)
    for at, value in summed.collect():
        total[at] = value
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1][:, : min(count, size)]


def apart(a: np.ndarray, b: np.ndarray) -> float:
    """Least distance between the boxes around two sets of places."""
    gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    return float(np.sqrt((gap * gap).sum()))


def interval_links(unit: np.ndarray, places: np.ndarray, a: slice, b: slice, min_cosine: float, reach: float) -> Iterator:
    """Rows of the intervals ``a`` and ``b`` that are linked, each pair once."""
    todo = [(a.start, a.stop, b.start, b.stop)]
    while todo:
        i, j, k, m = todo.pop()
        if i == j or k == m or apart(places[i:j], places[k:m]) > reach:
            continue
        if max(j - i, m - k) > INTERVAL_ROWS:
            x, y = (i + j) // 2, (k + m) // 2
            todo += [(i, x, k, y), (i, x, y, m), (x, j, y, m)] + ([(x, j, k, y)] if (i, j) != (k, m) else [])
            continue
        left, right = np.nonzero(unit[i:j] @ unit[k:m].T >= min_cosine)
        once = left + i < right + k
        yield left[once] + i, right[once] + k


def vector_links(vectors: DataFrame, min_cosine: float) -> DataFrame:
    """``node, root, links`` for distinct vectors with a link.

    ``vectors`` has ``node, label, vector, copies``. A node comes once for each
    pair of blocks in which it has links: ``links`` counts the vectors there,
    copies included, and ``root`` ties the node to what it is connected with.
    """
    size = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    axes = principal_axes(vectors, size, AXES)
    reach = math.sqrt(max(0.0, 2 - 2 * min_cosine)) + 1e-6
    grid = [f"cell{i}" for i in range(axes.shape[1])]

    @F.arrow_udf("array<double>")
    def project(values: pa.Array) -> pa.Array:
        places = unit_matrix(values, size) @ axes
        return pa.array(list(places), pa.list_(pa.float64()))

    placed = vectors.withColumns({"place": project("vector"), "size": F.size("vector")})
    placed = placed.withColumns({c: F.floor(F.get("place", F.lit(i)) / reach) for i, c in enumerate(grid)})
    ordered = placed.repartitionByRange("label", "size", *grid, "node").sortWithinPartitions("label", "size", *grid, "node")
    row = F.monotonically_increasing_id()
    ordered = ordered.withColumn("block", F.xxhash64("label", "size", F.floor(row / BLOCK_ROWS)))
    ordered = ordered.drop(*grid).checkpoint()

    low = [F.min(F.get("place", F.lit(i))) for i in range(len(grid))]
    high = [F.max(F.get("place", F.lit(i))) for i in range(len(grid))]
    boxes = ordered.groupBy("label", "size", "block").agg(F.array(*low).alias("low"), F.array(*high).alias("high"))
    slab = lambda c, at: F.floor(F.get(c, F.lit(0)) / reach) + at
    left = boxes.withColumn("slab", F.explode(F.sequence(slab("low", 0), slab("high", 0))))
    right = boxes.withColumn("slab", F.explode(F.sequence(slab("low", -1), slab("high", 1))))
    right = right.toDF("label", "size", "block2", "low2", "high2", "slab")
    gap = F.aggregate(
        F.arrays_zip("low", "high", "low2", "high2"), F.lit(0.0),
        lambda total, x: total + F.pow(F.greatest(F.lit(0.0), x["low"] - x["high2"], x["low2"] - x["high"]), F.lit(2.0)),
    )
    near = left.join(right, ["label", "size", "slab"]).where("block <= block2").where(gap <= reach * reach)
    also = left.join(right, ["label", "size", "slab"]).where("block > block2").where(gap <= reach * reach)
    near = near.select("block", "block2").union(also.select("block2", "block")).distinct()
    near = near.withColumn("cell", F.xxhash64("block", "block2"))
    sides = near.select("cell", F.explode(F.array_distinct(F.array("block", "block2"))).alias("block"))
    met = ordered.join(dealt(sides), "block").select("cell", "block", "node", "copies", "vector", "place")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            cells = table.column(0).to_numpy()
            for start, stop in zip(*(np.flatnonzero(x) for x in edges(cells))):
                yield linked(table.slice(start, stop - start + 1).combine_chunks())

    def edges(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        change = cells[1:] != cells[:-1]
        return np.append(True, change), np.append(change, True)

    def linked(cell: pa.Table) -> pa.RecordBatch:
        block, node, copies = (cell.column(i).to_numpy() for i in (1, 2, 3))
        unit = unit_matrix(cell.column(4).chunk(0), size)
        places = unit @ axes
        turn = int(np.searchsorted(block, block[-1]))  # rows of the second block; all rows if there is one block
        count, root = np.zeros(len(node), dtype=np.int64), np.arange(len(node))
        for a, b in interval_links(unit, places, slice(0, turn or len(node)), slice(turn, len(node)), min_cosine, reach):
            np.add.at(count, a, copies[b])
            np.add.at(count, b, copies[a])
            root = merge(root, a, b)
        own = np.flatnonzero(count)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (node[own], node[root[own]], count[own])], names=["node", "root", "links"])

    return met.repartition("cell").sortWithinPartitions("cell", "block").mapInArrow(link, "node long, root long, links long")


def link_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                 min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vectors``.

    Two vectors are linked if their labels are equal and not null, they have as
    many components, and their cosine in double precision is at least
    ``min_cosine``. ``n_links`` counts the other rows linked to a row directly,
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    the row that stands for it. Rows with a null label, and vectors that are
    null, empty, zero or hold null or non-finite components, link with nothing.
    Equal vectors are compared once, so many copies make no more pairs.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(
        F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector")
    )
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = sound & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull()
    rows = rows.withColumn("node", F.when(sound, F.xxhash64("label", "vector"))).checkpoint()
    distinct = rows.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"),
        F.count("*").alias("copies"), F.min("vec_id").alias("first"),
    ).checkpoint()
    links = vector_links(distinct, min_cosine).checkpoint()
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links.select("node", "root"))
    nodes = distinct.select("node", "copies", "first").join(counts, "node", "left").join(components, "node", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "node"))
    smallest = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    nodes = nodes.join(dealt(smallest), "component")
    nodes = nodes.select("node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    found = rows.join(dealt(nodes), "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def vector_links_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every vector."""
    return link_vectors(read_table(spark, folder, "embeddings"))
