"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from givelens.session import checkpoint_root

#: Rounds after which a graph of any real size has long settled.
MAX_ROUNDS = 100


def dealt(small: DataFrame) -> DataFrame:
    """Deal out a summed table anew before a join on its key.

    Without this the join would take the table's partitions as they are, and
    Spark could not split the partition of a key that the other side has in
    very many rows.
    """
    return small.hint("rebalance")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node with a link; the component is its smallest node.

    ``links`` has two columns of long, in any order and with repeats; links of
    a node to itself and links with a null are ignored. In each round every
    node passes its smallest neighbour to its larger neighbours, then to its
    smaller ones, until all components are stars around their smallest node.
    Minima are summed up before they are shuffled, and each round is written to
    the checkpoint folder, so neither a hub nor a lost executor holds it up.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = links.where(a != b).select(F.greatest(a, b).alias("n"), F.least(a, b).alias("low")).distinct()
    stars, mark = settled(stars)
    for _ in range(MAX_ROUNDS):
        if not mark[0]:
            break
        both = stars.union(stars.select("low", "n"))
        least = dealt(both.groupBy("n").agg(F.least("n", F.min("low")).alias("to")))
        larger = both.join(least, "n").where("low > n").select(F.col("low").alias("n"), F.col("to").alias("low")).distinct()
        least = larger.groupBy("n").agg(F.min("low").alias("to"))
        smaller = larger.join(dealt(least), "n").where("low != to").select("low", "to")
        stars, now = settled(smaller.union(least).toDF("n", "low").distinct())
        if now == mark:
            break
        mark = now
    else:
        raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
    return stars.toDF("node", "component")


def settled(stars: DataFrame) -> tuple[DataFrame, tuple[int, int]]:
    """The links, written down, with their number and a mark of their contents."""
    kept = stars.checkpoint()
    row = kept.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("n", "low")), F.lit(0))).first()
    return kept, (row[0], row[1])
