"""Remove long passages that an earlier document already has.

Passages are compared by hashes of runs of words; no tree of suffixes is built.
Each window of ``WINDOW`` words belongs to the run of ``PREFIX`` words in it with
the smallest hash, its prefix. This depends on nothing but its words, so equal
windows meet under the same prefix. Under a prefix, whole sections of text come
first: a section that a smaller document has too is removed at once. Only where a
prefix goes on in several ways are single windows compared. Groups are reduced to
their smallest document before they are shuffled, so a passage in a third of all
documents stays a small group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givelens.llm.columns import spread, with_own_columns
from givelens.llm.components import dealt
from givelens.llm.memory import Remembered
from givelens.session import scratch_dir
from givelens.sources.tables import read_table

WINDOW = 50
PREFIX = 10

BASE = 0x9E3779B97F4A7C15
NO_ID = (1 << 63) - 1

word_hash = Remembered(xxhash.xxh64_intdigest)


def powers(base: int, count: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(count, base, dtype=np.uint64).cumprod()])


class WordSums:
    """Hashes of any run of words of one text, from running sums over its words."""

    up, down = powers(BASE, 1 << 12), powers(pow(BASE, -1, 1 << 64), 1 << 12)

    def __init__(self, words: list[bytes]):
        n = len(words)
        if n >= len(self.up):
            WordSums.up, WordSums.down = powers(BASE, 2 * n), powers(pow(BASE, -1, 1 << 64), 2 * n)
        hashes = np.fromiter(map(word_hash.__getitem__, words), dtype=np.uint64, count=n)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * self.up[:n])])

    def runs(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        mixed = (self.sums[start + size] - self.sums[start]) * self.down[start]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(29))


def smallest_in_reach(keys: np.ndarray, reach: int) -> np.ndarray:
    """For each run of ``reach`` keys the place of the smallest, the first if equal."""
    at, width = np.arange(len(keys)), 1
    while width < reach:
        step = min(width, reach - width)
        left, right = at[:-step], at[step:]
        at = np.where(keys[right] < keys[left], right, left)
        width += step
    return at


def text_sections(words: list[bytes], window: int, prefix: int) -> tuple[np.ndarray, ...]:
    """Prefix hash, section hash, first window and number of windows of each section of a text.

    A section is a run of windows that belong to the same prefix.
    """
    if len(words) < window:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    sums = WordSums(words)
    keys = sums.runs(np.arange(len(words) - prefix + 1), prefix)
    at = smallest_in_reach(keys, window - prefix + 1)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    count = np.diff(np.append(first, len(at)))
    place = ((at[first] - first) * (1 << 20) + count).astype(np.uint64)
    return keys[at[first]], sums.runs(first, count + window - 1) ^ place * np.uint64(BASE), first, count


def lists(parts: list[list[np.ndarray]], names: list[str]) -> pa.ListArray:
    """One list of structs for each text."""
    offsets = np.concatenate([[0], np.cumsum([len(p[0]) for p in parts])]).astype(np.int32)
    fields = [np.concatenate(x) if parts else np.empty(0, np.int64) for x in zip(*parts)] if parts else [[]] * len(names)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in fields], names=names))


def cut(text: bytes, starts: np.ndarray, counts: np.ndarray, window: int) -> tuple[int, int, bytes]:
    """Words, removed words and the kept words with a blank between them."""
    words = text.split()
    if not len(starts):
        return len(words), 0, b" ".join(words)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + counts + window - 1, -1)
    kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
    return len(words), len(words) - len(kept), b" ".join([words[i] for i in kept.tolist()])


def repeated_windows(keyed: DataFrame, text: str, window: int, prefix: int) -> DataFrame:
    """``doc, row, start, count``: runs of windows that also start in a document with a smaller ``doc``."""

    @F.arrow_udf("array<struct<prefix: long, section: long, start: long, count: long>>")
    def sections(texts: pa.Array) -> pa.Array:
        found = [text_sections((t or b"").split(), window, prefix) for t in texts.cast(pa.binary()).to_pylist()]
        return lists([[x.view(np.int64) for x in f] for f in found], ["prefix", "section", "start", "count"])

    @F.arrow_udf("array<struct<window: long, start: long>>")
    def windows(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        found = []
        for t, prefixes in zip(texts.cast(pa.binary()).to_pylist(), wanted):
            words = t.split()
            keys, _, first, count = text_sections(words, window, prefix)
            open_ = np.isin(keys.view(np.int64), prefixes.values.to_numpy())
            first, count = first[open_], count[open_]
            starts = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            found.append([WordSums(words).runs(starts, window).view(np.int64), starts])
        return lists(found, ["window", "start"])

    spark = keyed.sparkSession
    path = scratch_dir(spark, "sections")
    keyed.select("doc", "row", F.explode(sections(text)).alias("s")).select("doc", "row", "s.*").write.parquet(path)
    parts = spark.read.parquet(path)

    seen = parts.groupBy("prefix", "section").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    branches = seen.groupBy("prefix").agg((F.count("*") > 1).alias("branches"))
    seen = seen.join(dealt(branches), "prefix").where("branches or first < last").drop("last")
    path = scratch_dir(spark, "repeated-sections")
    parts.join(dealt(seen), ["prefix", "section"]).where("branches or first < doc").write.parquet(path)
    met = spark.read.parquet(path)

    whole = met.where("first < doc").select("doc", "row", "start", "count")
    followed = met.where("first = doc").groupBy("doc", "row").agg(F.collect_set("prefix").alias("prefixes"))
    path = scratch_dir(spark, "windows")
    inner = keyed.select("doc", "row", text).join(followed, ["doc", "row"])
    inner = inner.select("doc", "row", F.explode(windows(text, "prefixes")).alias("w")).select("doc", "row", "w.*")
    inner.write.parquet(path)
    inner = spark.read.parquet(path)
    nodes = inner.groupBy("window").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    single = inner.join(dealt(nodes.drop("last")), "window").where("first < doc")
    return whole.union(single.select("doc", "row", "start", F.lit(1).cast("long")))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW,
                   prefix: int = PREFIX) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` to each row.

    Every word is removed that lies in a window of ``window`` words whose words
    also start in a document with a smaller id. Windows are judged on the texts
    as given. ``kept_text`` has the other words with one blank between them.
    A null text has no words. Rows without an id count as later than all others,
    and rows with the same id don't remove each other's passages. Columns of
    ``docs`` with the names above are replaced.
    """
    keyed = docs.withColumns({"__doc": F.coalesce(doc_id, F.lit(NO_ID)), "__row": F.xxhash64(doc_id, text)})
    slim = keyed.select(F.col("__doc").alias("doc"), F.col("__row").alias("row"), F.col(text).alias("text"))
    found = repeated_windows(slim, "text", window, prefix)
    found = found.groupBy(F.col("doc").alias("__doc"), F.col("row").alias("__row")).agg(
        F.collect_set(F.struct("start", "count")).alias("__runs")
    )

    @F.arrow_udf("n_words long, n_removed long, kept_text string")
    def kept(texts: pa.Array, runs: pa.Array) -> pa.Array:
        done = []
        for t, r in zip(texts.cast(pa.binary()).to_pylist(), runs):
            at = [r.values.field(i).to_numpy() for i in (0, 1)] if r.is_valid else [(), ()]
            done.append(cut(t or b"", *at, window))
        columns = list(zip(*done)) or [[], [], []]
        arrays = [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.binary()).cast(pa.string())]
        return pa.StructArray.from_arrays(arrays, names=["n_words", "n_removed", "kept_text"])

    joined = keyed.join(found, ["__doc", "__row"], "left")
    done = spread(joined, kept(F.col(text), F.col("__runs")), ["n_words", "n_removed", "kept_text"])
    return done.drop("__doc", "__row", "__runs")


def without_repeats(docs: DataFrame, text: str = "text", **settings) -> DataFrame:
    """``docs`` without passages that an earlier document has.

    Texts that lose nothing stay as they are; documents that lose everything go.
    """

    def clean(own: DataFrame) -> DataFrame:
        done = remove_repeats(own, text=text, **settings).where("n_removed = 0 or n_removed < n_words")
        return done.withColumn(text, F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col(text)))

    return with_own_columns(docs, ["n_words", "n_removed", "kept_text"], clean)


def repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    done = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
