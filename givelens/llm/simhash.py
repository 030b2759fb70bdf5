"""Near-duplicate documents by SimHash fingerprints within a few differing bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from givelens.llm.components import connected_components, dealt
from givelens.llm.groups import merge, whole_cells
from givelens.operators.lookups import checked_broadcast
from givelens.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

#: Fingerprints that one task compares with each other at most; larger cells are split.
CELL_ROWS = 8192
#: Fingerprints or nodes below one node of the index.
FANOUT = 8
#: Node pairs that are opened at a time.
OPEN_PAIRS = 100_000


def simhash(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text: a bit is set if it is in over half the shingle hashes.

    Shingles are ``size`` words in a row, joined by a blank, in lower-case
    ASCII; a shorter text is one shingle, and a text without words has 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    first, last = (starts[: 1 - size or None], ends[size - 1 :]) if len(words) >= size else (starts[:1], ends[-1:])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())], dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """SimHash of each whole text as a signed long; 0 for a null text."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        values = [simhash(t or b"", size) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(values, dtype=np.uint64).view(np.int64))

    return compute(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each 64-bit code in the Gray order, in which neighbours differ by one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Fingerprints of many cells in Gray order, below nodes that share bits.

    Each node has a mask of the bits that are equal in everything below it, and
    their pattern. Two nodes whose patterns differ in more than the allowed
    bits, counted over what both masks share, can't hold a match, so the whole
    groups below them are skipped.
    """

    def __init__(self, cells: np.ndarray, codes: np.ndarray):
        mask, pattern, cell = np.full(len(codes), ~np.uint64(0)), codes, cells
        self.levels = [(mask, pattern, None)]
        while True:
            change = np.concatenate([[True], cell[1:] != cell[:-1]])
            begin = np.flatnonzero(change)
            if len(begin) == len(cell):
                break
            place = np.arange(len(cell)) - np.repeat(begin, np.diff(np.append(begin, len(cell))))
            starts = np.flatnonzero(place % FANOUT == 0)
            every, some = np.bitwise_and.reduceat(pattern, starts), np.bitwise_or.reduceat(pattern, starts)
            mask = np.bitwise_and.reduceat(mask, starts) & ~(every ^ some)
            pattern, cell = every & mask, cell[starts]
            self.levels.append((mask, pattern, np.append(starts, len(place))))

    def close_pairs(self, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of fingerprints of the same cell that differ in at most ``max_bits``, in bounded parts."""
        top = np.arange(len(self.levels[-1][0]))
        todo = [(len(self.levels) - 1, top, top)]
        while todo:
            level, a, b = todo.pop()
            if level == 0:
                yield a, b
                continue
            if len(a) > OPEN_PAIRS:
                todo += [(level, a[i : i + OPEN_PAIRS], b[i : i + OPEN_PAIRS]) for i in range(0, len(a), OPEN_PAIRS)]
                continue
            starts = self.levels[level][2]
            mask, pattern, _ = self.levels[level - 1]
            wide = starts[b + 1] - starts[b]
            times = (starts[a + 1] - starts[a]) * wide
            at = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            wide = np.repeat(wide, times)
            below_a, below_b = np.repeat(starts[a], times) + at // wide, np.repeat(starts[b], times) + at % wide
            differ = np.bitwise_count((pattern[below_a] ^ pattern[below_b]) & mask[below_a] & mask[below_b])
            open_ = (differ <= max_bits) & ((below_a < below_b) | (below_a == below_b) & (level > 1))
            todo.append((level - 1, below_a[open_], below_b[open_]))


def close_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``code`` values within ``max_bits`` bits.

    Codes that differ in at most ``max_bits`` bits agree in one of
    ``max_bits + 1`` blocks of bits, so they are compared within the cells of
    codes that agree in a block. Cells of over ``CELL_ROWS`` codes are dealt
    to several tasks, each with two parts of the cell. A task returns a tree of
    links for each group that it finds, not all pairs.
    """
    blocks = max_bits + 1
    bounds = [64 * i // blocks for i in range(blocks + 1)]
    block_cells = [
        F.xxhash64(F.lit(i), F.shiftrightunsigned("code", low).bitwiseAND(F.lit((1 << (high - low)) - 1)))
        for i, (low, high) in enumerate(zip(bounds, bounds[1:]))
    ] if max_bits else [F.col("code")]
    placed = codes.select("code", F.explode(F.array(*block_cells)).alias("cell"))
    large = placed.groupBy("cell").count().where(F.col("count") > CELL_ROWS)
    large = large.select("cell", F.ceil(F.col("count") / (CELL_ROWS // 2)).cast("int").alias("parts"))
    placed = placed.join(checked_broadcast(dealt(large)), "cell", "left")
    part = F.pmod(F.xxhash64("code"), "parts").cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.xxhash64("cell", F.least(part, other), F.greatest(part, other)),
    )
    placed = placed.select(F.explode(F.coalesce(pairs, F.array("cell"))).alias("cell"), "code")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_cells(batches):
            cells, found = part.column(0).to_numpy(), part.column(1).to_numpy().view(np.uint64)
            order = np.lexsort((gray_rank(found), cells))
            cells, found = cells[order], found[order]
            root = np.arange(len(found))
            for a, b in GrayIndex(cells, found).close_pairs(max_bits):
                root = merge(root, a, b)
            linked = np.flatnonzero(root != np.arange(len(root)))
            ends = [found[linked].view(np.int64), found[root[linked]].view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in ends], names=["a", "b"])

    return placed.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long")


def grouped_rows(docs: DataFrame, doc_id: str, text: str, size: int, max_bits: int, *more: Column) -> DataFrame:
    """``doc_id, code, component, component_id`` and the columns ``more`` of every row of ``docs``.

    ``component`` marks the group of near copies, also where no row has an id.
    """
    marked = docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), size).alias("code"), *more).checkpoint()
    first = marked.groupBy("code").agg(F.min("doc_id").alias("first"))
    components = connected_components(close_links(first.select("code"), max_bits))
    grouped = first.join(components, first["code"] == components["node"], "left")
    grouped = grouped.select("code", "first", F.coalesce("component", "code").alias("component")).checkpoint()
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = grouped.join(dealt(smallest), "component").select("code", "component", "component_id")
    return marked.join(dealt(labels), "code")


def simhash_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                   max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest id that links lead to, the own one
    included. Exact copies share a fingerprint and are compared once. Null and
    empty texts have fingerprint 0 and are linked like any others; a null id
    counts only where a whole component has no other. Repeated rows stay.
    """
    return grouped_rows(docs, doc_id, text, size, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near copies, one with the smallest id.

    Rows are told apart by id and text. So unrelated texts all stay if they
    share an id or have none, and a row without an id stays only if its whole
    group has none.
    """
    row = F.xxhash64(doc_id, text)
    groups = grouped_rows(docs, doc_id, text, size, max_bits, row.alias("row"))
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("component").agg(F.min("row").alias("__row"))
    return docs.withColumn("__row", row).join(kept.select("__row"), "__row", "left_semi").dropDuplicates(["__row"]).select(*docs.columns)


def simhash_job(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_table(spark, folder, "documents").select("doc_id", "text"))
