"""Approximate nearest neighbours by p-stable hashing with several probes.

Every vector gets one bucket in each of a few tables. A bucket is a cell of a
grid on random axes. A query visits the buckets in the order of the estimated
chance that a neighbour lies there, until the chances add up to the wanted
recall, and the candidates of all tables are ranked by their exact scores.

For the largest inner product, vectors are scaled and given one more component
so that all have length one. Then the largest inner product is the least
distance, and where a neighbour lies on an axis follows from the query's place
and from how alike neighbours usually are. The latter is measured for a few
sample queries against all vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from givelens.llm.components import dealt
from givelens.session import checkpoint_root, ship_code
from givelens.sources.tables import read_table

NEIGHBOURS = 20
TABLES = 2
#: Wanted share of the true neighbours of a hard query, all tables together.
RECALL = 0.97
#: Vectors that the grid is fitted to, and those of them that serve as queries.
SAMPLE_ROWS, SAMPLE_QUERIES = 1000, 100
#: Share of the sample queries whose neighbours are less alike than the grid expects.
HARD_SHARE = 0.1
#: Wanted size of a bucket, the most probes in a table for which smaller buckets are worth it, and axes.
BUCKET_ROWS, MOST_PROBES, MOST_AXES = 1024, 48, 24
#: Vectors of a bucket that are held in memory at a time, and queries that they are compared with at once.
PIECE_ROWS, QUERY_ROWS = 8192, 512
SEED = 11


def as_matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors in double precision, with zeros up to ``size``."""
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), size))
    matrix[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


def cumulated(x: np.ndarray) -> np.ndarray:
    """The normal distribution function."""
    return 0.5 * (1 + np.vectorize(math.erf, otypes=[float])(x / math.sqrt(2)))


@dataclass
class Grid:
    """Random axes of all tables, and what is known of neighbours."""

    size: int  # components of a vector
    longest: float  # length of the longest vector
    alike: float  # cosine of a query and its last wanted neighbour, both of length one
    axes: int  # axes of a table

    def __post_init__(self):
        random = np.random.default_rng(SEED)
        self.spread = math.sqrt(max(1 - self.alike**2, 1e-6))
        self.width = 2 * self.spread
        self.directions = random.standard_normal((TABLES * MOST_AXES, self.size + 1)).T
        self.offsets = random.random(TABLES * MOST_AXES)

    def places(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """Places on all axes, in cells."""
        if queries:
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            rest = np.zeros((len(unit), 1))
        else:
            unit = vectors / self.longest
            rest = np.sqrt(np.maximum(1 - np.sum(unit * unit, axis=1, keepdims=True), 0))
        return np.hstack([unit, rest]) @ self.directions / self.width + self.offsets

    def own_axes(self, table: int) -> slice:
        return slice(table * MOST_AXES, table * MOST_AXES + self.axes)

    def bucket(self, table: int, cells: np.ndarray) -> np.ndarray:
        """One number for each row of cells. Buckets that get the same number by chance become one."""
        factors = np.random.default_rng([SEED, table]).integers(1, 2**62, MOST_AXES + 1, dtype=np.int64)
        return cells.astype(np.int64) @ (factors[:self.axes] * 2 + 1) + factors[-1]

    def probes(self, places: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Cells to visit for a query at ``places`` in one table, the likeliest first."""
        wanted = 1 - (1 - RECALL) ** (1 / TABLES)
        spare = (1 - wanted) / 4 / max(len(places), 1)
        cells, chances = np.zeros((1, 0)), np.ones(1)
        centre = (places - offsets) * self.alike + offsets
        spread = self.spread / self.width
        for middle in centre:
            near = np.arange(math.floor(middle - 4 * spread), math.floor(middle + 4 * spread) + 1)
            chance = np.diff(cumulated((np.append(near, near[-1] + 1) - middle) / spread))
            chances = np.outer(chances, chance).ravel()
            order = np.argsort(-chances, kind="stable")
            order = order[:int(np.searchsorted(np.cumsum(chances[order]), chances.sum() - spare)) + 1]
            cells = np.hstack([cells[order // len(near)], near[order % len(near)][:, None]])
            chances = chances[order]
        return cells[:int(np.searchsorted(np.cumsum(chances), wanted)) + 1]


def sound(vector: str) -> Column:
    """Whether a vector can be compared: neither null nor zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_grid(vectors: DataFrame, count: int) -> Grid:
    """A grid for ``count`` vectors (``id, vector``), fitted to a bounded sample of them."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    size, longest = vectors.agg(F.max(F.size("vector")), F.sqrt(F.max(square))).first()
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()
    sample = as_matrix(sample.column(0).combine_chunks(), size)
    queries = sample[:SAMPLE_QUERIES] / np.linalg.norm(sample[:SAMPLE_QUERIES], axis=1, keepdims=True)
    wanted = min(NEIGHBOURS + 1, count)  # each query meets itself too

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((len(queries), wanted), -np.inf)
        for batch in batches:
            scores = np.hstack([best, queries @ as_matrix(batch.column(0), size).T])
            best = -np.partition(-scores, wanted - 1, axis=1)[:, :wanted]
        query = np.repeat(np.arange(len(queries)), wanted)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(best.ravel())], names=["query", "score"])

    ranked = vectors.select("vector").mapInArrow(nearest, "query long, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    last = [row.score for row in ranked.withColumn("rank", rank).where(F.col("rank") == wanted).collect()]
    alike = float(np.clip(np.quantile(last, HARD_SHARE) / longest, 0, 1))

    grid = Grid(size, longest, alike, 0)
    cells, starts = np.floor(grid.places(sample, False)), grid.places(queries, True)
    rows = count
    while rows > BUCKET_ROWS and grid.axes < MOST_AXES:
        trial = slice(0, grid.axes + 1)
        if np.mean([len(grid.probes(start[trial], grid.offsets[trial])) for start in starts]) > MOST_PROBES:
            break
        _, sizes = np.unique(cells[:, grid.axes], return_counts=True)
        rows *= np.sum((sizes / len(cells)) ** 2)
        grid.axes += 1
    return grid


def best_of(query: np.ndarray, score: np.ndarray, found: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """The ``count`` best different candidates of each query."""
    order = np.lexsort((found, -score, query))
    query, score, found = query[order], score[order], found[order]
    again = np.zeros(len(query), dtype=bool)
    again[1:] = (query[1:] == query[:-1]) & (found[1:] == found[:-1])
    query, score, found = query[~again], score[~again], found[~again]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < count], score[rank < count], found[rank < count]


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products row by row, summed from the first component to the last, so equal vectors score alike."""
    total = np.zeros(len(left))
    for i in range(left.shape[1]):
        total += left[:, i] * right[:, i]
    return total


def nearest_neighbours(vectors: DataFrame, is_query: Column, vec_id: str = "vec_id", vector: str = "embedding",
                       count: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``count`` rows with the largest inner product that were found.

    ``is_query`` marks the rows that are queries; all other rows and the other
    queries are candidates. ``score`` is the inner product of the original
    vectors in double precision, ties go to the smaller id, and a query has
    fewer rows if there are fewer candidates. Vectors that are null, empty, zero
    or hold null or non-finite components take no part, nor do rows without an
    id; shorter vectors count as filled up with zeros. Of equal vectors only as
    many as can be neighbours are kept as candidates, so copies cost nothing.
    Other columns don't matter. Ids are integers and occur once.
    """
    ship_code()
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("asks"))
    rows = rows.where(sound("vector") & F.col("id").isNotNull())
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = rows.select("id", "vector").withColumn("copy", copy).where(F.col("copy") <= count + 1).drop("copy").checkpoint()
    total = candidates.count()
    if not total:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    grid = fit_grid(candidates, total)

    @F.arrow_udf("array<long>")
    def buckets(values: pa.Array) -> pa.Array:
        cells = np.floor(grid.places(as_matrix(values, grid.size), False))
        found = [grid.bucket(t, cells[:, grid.own_axes(t)]) for t in range(TABLES if grid.axes else 1)]
        return pa.array(list(np.stack(found, axis=1)), pa.list_(pa.int64()))

    @F.arrow_udf("array<long>")
    def visited(values: pa.Array) -> pa.Array:
        found = []
        for start in grid.places(as_matrix(values, grid.size), True):
            tables = [(t, grid.own_axes(t)) for t in range(TABLES if grid.axes else 1)]
            found.append(np.concatenate([grid.bucket(t, grid.probes(start[own], grid.offsets[own])) for t, own in tables]))
        return pa.array(found, pa.list_(pa.int64()))

    placed = candidates.withColumn("bucket", F.explode(buckets("vector")))
    sizes = placed.groupBy("bucket").agg(F.ceil(F.count("*") / PIECE_ROWS).cast("int").alias("pieces"))
    sizes = sizes.checkpoint()
    large = sizes.where("pieces > 1")
    piece = F.pmod(F.xxhash64("id"), F.coalesce("pieces", F.lit(1))).cast("int")
    placed = placed.join(dealt(large), "bucket", "left").select("bucket", piece.alias("piece"), F.lit(False).alias("asks"), "id", "vector")
    asked = rows.where("asks").select("id", "vector", F.explode(F.array_distinct(visited("vector"))).alias("bucket"))
    asked = asked.join(dealt(sizes), "bucket").withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    met = placed.unionByName(asked.withColumn("asks", F.lit(True)).select(*placed.columns))
    met = met.select(F.xxhash64("bucket", "piece").alias("cell"), "asks", "id", "vector")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, waiting = (np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)), []
        cell, held, ids = None, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            cells, asks, own = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            matrix = as_matrix(batch.column(3), grid.size)
            turn = np.flatnonzero(np.append(True, (cells[1:] != cells[:-1]) | (asks[1:] != asks[:-1])))
            for start, stop in zip(turn, np.append(turn[1:], len(cells))):
                block = slice(start, stop)
                if not asks[start]:
                    more = cells[start] == cell
                    held = np.vstack([held, matrix[block]]) if more else matrix[block]
                    ids = np.append(ids, own[block]) if more else own[block]
                    cell = cells[start]
                elif cells[start] == cell:
                    for at in range(start, stop, QUERY_ROWS):
                        part = slice(at, min(at + QUERY_ROWS, stop))
                        waiting.append(closest(matrix[part], own[part], held, ids))
            if sum(len(w[0]) for w in waiting) > 500_000:
                best, waiting = best_of(*map(np.concatenate, zip(best, *waiting)), count), []
        query, score, found = best_of(*map(np.concatenate, zip(best, *waiting)), count)
        query, starts = np.unique(query, return_index=True)
        hits = pa.StructArray.from_arrays([pa.array(-score), pa.array(found)], names=["loss", "vec_id"])
        hits = pa.ListArray.from_arrays(pa.array(np.append(starts, len(found)), pa.int32()), hits)
        yield pa.RecordBatch.from_arrays([pa.array(query), hits], names=["query_id", "hits"])

    def closest(queries: np.ndarray, own: np.ndarray, held: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        scores = queries @ held.T
        scores[own[:, None] == ids] = -np.inf
        if len(ids) > count:
            least = np.partition(scores, len(ids) - count, axis=1)[:, len(ids) - count]
        else:
            least = np.full(len(own), -np.finfo(float).max)
        # A matrix product rounds in its own way, so all that might be among the best are scored again.
        slack = 1e-12 * np.linalg.norm(queries, axis=1) * grid.longest
        query, found = np.nonzero(scores >= np.maximum(least - slack, -np.finfo(float).max)[:, None])
        return best_of(own[query], exact_scores(queries[query], held[found]), ids[found], count)

    # A task has one row for each query with its best hits there: no more than the wanted ones for each probe.
    hits = "query_id long, hits array<struct<loss: double, vec_id: long>>"
    compared = met.repartition("cell").sortWithinPartitions("cell", "asks").mapInArrow(compare, hits)
    best = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))), 1, count)
    ranked = compared.groupBy("query_id").agg(best.alias("hits")).select("query_id", F.posexplode("hits").alias("rank", "hit"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (0 - F.col("hit.loss")).alias("score"))


def neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
