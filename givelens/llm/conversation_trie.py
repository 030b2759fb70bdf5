"""The prefix trie of conversations: what shared beginnings there are, and what caching them saves.

Identical conversations are collapsed into one weighted sequence of turns first.
Sequences that are proper prefixes of others are dropped by an anti-join, which
leaves the leaves, and the weighted prefixes of the rest are summed up by node.

A node is known by its depth and two 64-bit sums (exclusive or) of hashes of the
turns above it with their places. Sums of parts can be added up, so even one
conversation with a great share of all turns is worked on in many pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from givelens.llm.columns import words
from givelens.llm.components import dealt
from givelens.session import checkpoint_root

#: Rows of a conversation, and ids in one part of an end list, that are worked on together: 2 to this power.
PIECE_BITS = 12
NODE = ["depth", "a", "b"]


class Trie(NamedTuple):
    """``nodes`` has one row per node, ``ends`` the ids of the conversations that end there, in ordered parts."""

    nodes: DataFrame
    ends: DataFrame


def running(rows: DataFrame, key: str, piece: Column, order: Sequence[Column], down: bool,
            totals: dict[str, tuple[Callable, Column, Callable]]) -> DataFrame:
    """``rows`` with running totals within ``key``, each row included.

    ``piece`` cuts a key's rows, in their order, into pieces of bounded size
    (``down`` if it falls along the order). ``totals`` maps a new column to its
    aggregate function, its input, and how two totals are put together.
    """
    rows = rows.withColumn("__piece", piece)
    sums = rows.groupBy(key, "__piece").agg(*(f(x).alias(n) for n, (f, x, _) in totals.items()))
    earlier = Window.partitionBy(key).orderBy(F.desc("__piece") if down else F.asc("__piece"))
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(key, "__piece", *(f(n).over(earlier).alias(f"__{n}") for n, (f, _, _) in totals.items()))
    carried = carried.where(" or ".join(f"__{n} is not null" for n in totals))
    within = Window.partitionBy(key, "__piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({n: f(x).over(within) for n, (f, x, _) in totals.items()})
    rows = rows.join(carried, [key, "__piece"], "left")
    put = {n: F.when(F.col(f"__{n}").isNull(), F.col(n)).otherwise(add(F.col(n), F.col(f"__{n}")))
           for n, (_, _, add) in totals.items()}
    return rows.withColumns(put).drop("__piece", *(f"__{n}" for n in totals))


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, place, role, text``: turns numbered from 1 within their conversation.

    They are ordered by ``turn`` (null first), then role and text, so that
    turns with equal numbers have one order too. Null roles and texts become
    empty. Turns without a ``conv_id`` belong to no conversation and are left
    out, as are all other columns.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    piece = F.coalesce(F.shiftright("turn", PIECE_BITS), F.lit(-(2**63)))
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    count = {"place": (F.sum, F.lit(1), lambda x, y: x + y)}
    return running(rows, "conv_id", piece, order, False, count).select("conv_id", "place", "role", "text")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns`` (``conv_id, turn, role, text``; ids and turns are integers).

    A node stands for the first ``depth`` turns that one or more conversations
    have in common; the root stands for none. ``conversations`` may name more
    ``conv_id``; those without turns end at the root. ``nodes`` has ``conv_id``
    (the smallest that begins so), ``depth``, ``parent_conv_id``, ``n_convs``
    (conversations that begin so), ``n_children``, ``n_leaves`` (childless nodes
    below it or itself) and ``saved_tokens``: the words that need no second
    reading if every turn of its subtree is read once for all conversations
    that share it. ``ends`` has ``conv_id, depth`` of the node, ``part`` and the
    ascending ``ids`` of the conversations with no further turn.

    Turns are ordered as in ``number_turns``, which also says what becomes of
    nulls; repeated turns count as often as they occur, and no text is too
    long or too empty. Without conversations there is no node.
    """
    checkpoint_root(turns.sparkSession)
    mark = lambda seed: F.xxhash64(F.xxhash64(F.lit(seed), "role", "text"), "place")
    placed = number_turns(turns).select(
        "conv_id", "place", mark(1).alias("x"), mark(2).alias("y"), F.size(words(F.col("text"))).cast("long").alias("words")
    ).checkpoint()
    whole = placed.groupBy("conv_id").agg(F.count("*").alias("depth"), F.bit_xor("x").alias("a"), F.bit_xor("y").alias("b"))
    if conversations is not None:
        more = conversations.where("conv_id is not null").select("conv_id").distinct()
        whole = more.join(whole, "conv_id", "full")
    whole = whole.select("conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in NODE)).checkpoint()

    sequences = whole.groupBy(*NODE).agg(F.count("*").alias("weight"), F.min("conv_id").alias("first")).checkpoint()
    own = sequences.select(F.col("first").alias("conv_id"), "weight", F.col("depth").alias("length"))
    flip = lambda x, y: x.bitwiseXOR(y)
    path = running(
        placed.join(dealt(own), "conv_id"), "conv_id", F.shiftright("place", PIECE_BITS), [F.asc("place")], False,
        {"a": (F.bit_xor, F.col("x"), flip), "b": (F.bit_xor, F.col("y"), flip)},
    )
    above = {"up_a": flip(F.col("a"), F.col("x")), "up_b": flip(F.col("b"), F.col("y"))}
    path = path.withColumns(above).withColumnRenamed("place", "depth").drop("x", "y")
    none = F.lit(0).cast("long")
    root = own.select("conv_id", "weight", "length", *(none.alias(c) for c in ("depth", "a", "b", "up_a", "up_b", "words")))
    path = path.unionByName(root).checkpoint()

    nodes = path.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"),
        F.max("words").alias("words"), F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"),
    ).checkpoint()
    inner = path.where("depth < length").select(*NODE).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select(F.col("first").alias("conv_id"), "depth", F.lit(1).alias("leaf"))

    # Each node's own saving stands on the path of its smallest conversation, so a path's
    # sum from a node down, taken over all paths through it, counts its subtree once.
    saved = (F.col("n_convs") - 1) * F.col("words")
    once = nodes.select("conv_id", "depth", saved.alias("saved")).join(leaves, ["conv_id", "depth"], "left")
    plus = lambda x, y: x + y
    below = running(
        path.select("conv_id", *NODE).join(once, ["conv_id", "depth"], "left").fillna(0, ["saved", "leaf"]),
        "conv_id", F.shiftright("depth", PIECE_BITS), [F.desc("depth")], True,
        {"saved_below": (F.sum, F.col("saved"), plus), "leaves_below": (F.sum, F.col("leaf"), plus)},
    )
    below = below.groupBy(*NODE).agg(F.sum("saved_below").alias("saved_tokens"), F.sum("leaves_below").alias("n_leaves"))

    up = [(F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")]
    children = nodes.where("depth > 0").groupBy(*up).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(below, NODE).join(children, NODE, "left").join(dealt(parents), ["depth", "up_a", "up_b"], "left")
    found = found.select("conv_id", "depth", "parent_conv_id", "n_convs",
                         F.coalesce("n_children", none).alias("n_children"), "n_leaves", "saved_tokens")

    parts = whole.groupBy(*NODE, F.shiftright("conv_id", PIECE_BITS).alias("part"))
    parts = parts.agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    ends = parts.join(dealt(nodes.select(*NODE, "conv_id")), NODE).select("conv_id", "depth", "part", "ids")
    return Trie(found, ends)


def end_digests(ends: DataFrame) -> DataFrame:
    """``conv_id, depth, ends_sha256``: the SHA-256 of each end list, its ids in decimal and joined by commas.

    The parts of a list are hashed one after another as they come, so a list of any length needs little memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for conv, depth, ids in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if (conv, depth) == node:
                    state.update(f",{ids}".encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (conv, depth), hashlib.sha256(ids.encode())
            yield rows(done)
        if node:
            yield rows([(*node, state.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [(), (), ()]
        types = pa.int64(), pa.int64(), pa.string()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["conv_id", "depth", "ends_sha256"])

    text = F.array_join(F.transform("ids", lambda x: x.cast("string")), ",")
    lists = ends.select("conv_id", "depth", text.alias("ids"), "part").repartition("conv_id", "depth")
    lists = lists.sortWithinPartitions("conv_id", "depth", "part").drop("part")
    return lists.mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")


def trie_report(trie: Trie) -> DataFrame:
    """The nodes of a trie with the digest of their end lists; that of an empty list is the digest of no text."""
    digests = trie.nodes.join(end_digests(trie.ends), ["conv_id", "depth"], "left")
    return digests.fillna(hashlib.sha256(b"").hexdigest(), "ends_sha256")
