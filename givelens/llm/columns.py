"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that separate words; a word is a run of any others.
WORD_BREAKS = " \t\n\x0b\f\r"


def spread(df: DataFrame, result: Column, names: Sequence[str]) -> DataFrame:
    """Add the fields ``names`` of the struct column ``result`` as columns.

    A column of ``df`` with the name of a field gives way to it. The struct
    comes out of a generator, so a later filter on a field reads the field;
    Spark would otherwise work out the whole struct again in the filter.
    """
    held = "__result"
    return df.withColumn(held, F.explode(F.array(result))).withColumns({n: F.col(held)[n] for n in names}).drop(held)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text; none for a null text."""
    blank = F.coalesce(text, F.lit(""))
    for c in WORD_BREAKS[1:]:
        blank = F.replace(blank, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(blank, " "), "")


def with_own_columns(docs: DataFrame, names: Sequence[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The columns of ``docs`` after ``work``, which may add columns called ``names``.

    Columns that ``docs`` has under these names already are put aside meanwhile.
    """
    taken = {n.lower() for n in names}
    aside = {c: f"__own_{c}" for c in docs.columns if c.lower() in taken}
    done = work(docs.withColumnsRenamed(aside))
    return done.select(*[F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns])
