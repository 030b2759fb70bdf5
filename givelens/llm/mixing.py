"""Mix documents so that sources, languages and topics reach target shares of the tokens.

Token counts are summed up to one row for each combination of source, language
and topic. Iterative proportional fitting rakes the weights of these cells to
the target shares of one column after the other until all hold. The ratio of
new to old weight, scaled to the stated size of the mix, is the number of copies
that each document of the cell gets on average: whole copies for certain, and
one more with the probability of the rest. So a rare group is repeated to reach
its share, and doesn't shrink the others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from givelens.llm.columns import with_own_columns
from givelens.operators.lookups import checked_broadcast
from givelens.session import checkpoint_root
from givelens.sources.tables import read_table

#: Target shares are the present shares to this power: rare groups gain, large ones lose.
TEMPERATURE = 0.7
#: Tokens of the mix for each token of the documents.
MIX_SIZE = 1.0
TOLERANCE = 1e-6
MAX_ROUNDS = 100
#: Cells that one partition holds while weights are raked.
CELLS_IN_A_PARTITION = 200_000
SEED = 42

TOPIC_MARKS = {
    "licensing": r"(?i)\b(?:licensed|released) under\b",
    "records": r" \| ",
    "contacts": r"\w@\w|\+\d",
}


def topic_of(text: Column) -> Column:
    """A coarse topic by marks in the text: the first of ``TOPIC_MARKS`` that occurs, else "general"."""
    found = [F.when(text.rlike(pattern), F.lit(name)) for name, pattern in TOPIC_MARKS.items()]
    return F.coalesce(*found, F.lit("general"))


def tempered_targets(cells: DataFrame, column: str, power: float = TEMPERATURE) -> DataFrame:
    """``column, share``: the present token shares of a column to a power, with sum one."""
    sums = cells.groupBy(column).agg(F.pow(F.sum("weight"), F.lit(power)).alias("share"))
    total = sums.agg(F.sum("share")).first()[0] or 1.0
    return sums.withColumn("share", F.col("share") / total)


def rake(cells: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """Change ``weight`` until the weights of each column of ``targets`` sum up to its shares.

    Every round is written to the checkpoint folder. If targets contradict each
    other or ask for groups that don't exist, the closest weights after
    ``MAX_ROUNDS`` remain. Rows whose group has no target lose their weight.
    """
    goals = []
    for column, shares in targets.items():
        goal = f"__goal_{column}"
        goals.append((column, goal))
        cells = cells.join(shares.select(column, F.col("share").alias(goal)), column, "left").fillna({goal: 0.0})
    cells = cells.checkpoint()
    cells = cells.coalesce(1 + cells.count() // CELLS_IN_A_PARTITION)
    for _ in range(MAX_ROUNDS):
        for column, goal in goals:
            sums = cells.groupBy(column).agg(F.sum("weight").alias("__sum"))
            factor = F.when(F.col("__sum") > 0, F.col(goal) / F.col("__sum")).otherwise(0.0)
            cells = cells.join(sums, column).withColumn("weight", F.col("weight") * factor).drop("__sum")
        cells = cells.checkpoint()
        misses = [cells.groupBy(c).agg(F.abs(F.sum("weight") - F.first(g)).alias("miss")).agg(F.max("miss")) for c, g in goals[:-1]]
        if all((m.first()[0] or 0) <= TOLERANCE for m in misses):
            break
    return cells.drop(*[g for _, g in goals])


def sampling_rates(docs: DataFrame, keys: Sequence[str], tokens: str, targets: Mapping[str, DataFrame] | None = None,
                   size: float = MIX_SIZE) -> DataFrame:
    """``keys, sampling_rate`` of each cell; drawn at these rates, ``docs`` give ``size`` times their tokens."""
    checkpoint_root(docs.sparkSession)
    cells = docs.groupBy(*keys).agg(F.sum(tokens).cast("double").alias("tokens")).where("tokens > 0").checkpoint()
    total = cells.agg(F.sum("tokens")).first()[0] or 1.0
    cells = cells.withColumn("weight", F.col("tokens") / total)
    raked = rake(cells, targets or {k: tempered_targets(cells, k) for k in keys})
    reached = raked.agg(F.sum("weight")).first()[0] or 1.0
    return raked.select(*keys, (F.col("weight") / F.col("tokens") * (size * total / reached)).alias("sampling_rate"))


def mix_documents(docs: DataFrame, topic: Column | None = None, targets: Mapping[str, DataFrame] | None = None,
                  size: float = MIX_SIZE, seed: int = SEED, doc_id: str = "doc_id", text: str = "text", source: str = "source", lang: str = "lang") -> DataFrame:
    """Add ``topic``, ``n_words``, ``sampling_rate``, ``n_copies`` and ``sampled`` to each row.

    ``targets`` maps "source", "lang" and "topic" to tables of that column and its
    ``share``; without it, present shares are evened out by ``TEMPERATURE``. The
    mix has ``size`` times the words of ``docs`` on average. ``sampling_rate`` is
    the mean number of copies of a document in it, over one in groups that must
    grow, and ``n_copies`` the drawn number; ``sampled`` marks documents with any.
    The draw depends only on seed, id and text, so it can be repeated, and
    repeated rows share it. Null sources and languages are groups of their own,
    written as an empty text in ``targets``. Documents without words, as with a
    null text, carry no weight and get the rate of their cell, or 0 if it has
    none. Columns of ``docs`` with the names above are replaced.
    """
    words = F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")
    group = {"source": F.coalesce(source, F.lit("")), "lang": F.coalesce(lang, F.lit(""))}
    keys = ["__source", "__lang", "__topic"]
    known = docs.withColumns({
        "topic": F.coalesce(topic if topic is not None else topic_of(F.col(text)), F.lit("general")), "n_words": words,
    }).drop("sampling_rate", "n_copies", "sampled")
    known = known.withColumns({"__source": group["source"], "__lang": group["lang"], "__topic": F.col("topic")})
    if targets:
        targets = {f"__{k}": t.withColumnRenamed(k, f"__{k}") for k, t in targets.items()}
    rates = sampling_rates(known, keys, "n_words", targets, size)
    draw = F.pmod(F.xxhash64(F.lit(seed), doc_id, text), F.lit(1 << 52)) / float(1 << 52)
    mixed = known.join(checked_broadcast(rates), keys, "left").drop(*keys).fillna({"sampling_rate": 0.0})
    whole = F.floor("sampling_rate")
    copies = whole + (draw < F.col("sampling_rate") - whole).cast("long")
    return mixed.withColumn("n_copies", copies).withColumn("sampled", F.col("n_copies") > 0)


def draw_mix(docs: DataFrame, **settings) -> DataFrame:
    """A row for each copy that ``mix_documents`` draws, with the columns of ``docs``."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("n_copies").cast("int")))
    added = ["topic", "n_words", "sampling_rate", "n_copies", "sampled"]
    return with_own_columns(docs, added, lambda d: mix_documents(d, **settings).withColumn("__copy", copies))


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling rate and drawn copies of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    return mix_documents(docs).drop("text")
