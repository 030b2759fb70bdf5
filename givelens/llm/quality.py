"""Keep documents that read like prose, by a table of thresholds.

Measures and rules are plain column expressions: the whole table of rules is
compiled into one projection over the documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from givelens.llm.columns import bind, spread, with_own_columns, words
from givelens.sources.tables import read_table

SYMBOLS = "#*$%&|<>"

#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = {
    "en": "the of and to in is that for it was on with as be at by this are from have",
    "de": "der die und den von zu das mit sich des auf ist im dem nicht ein eine als auch",
    "fr": "de la le et les des en un du une que est pour qui dans sur pas au avec",
    "es": "de la que el en y los se del las un por con no una su para es al lo",
}

#: What may stand around a word without being part of it.
PUNCTUATION = ".,;:!?¡¿…\"'()[]{}«»‹›„“”‚‘’*_-–—"

#: Words in a window whose repetition counts.
REPEAT_WINDOW = 5


class Rule(NamedTuple):
    """A document passes if ``low <= measure / per <= high``; no ``per``: the measure itself.

    One with less than ``least`` of ``per`` passes too: its ratio says nothing yet.
    So does one without the measure.
    """

    name: str
    measure: str
    per: str | None
    low: float
    high: float
    least: int = 0


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 14.0),
    Rule("symbol_ratio", "n_symbols", "n_words", 0.0, 0.1),
    Rule("shout_ratio", "n_marks", "n_words", 0.0, 0.3),
    # Under 25 words this ratio would ask for a stop word where less than one is due.
    Rule("stop_word_ratio", "n_stop_words", "n_words", 0.04, 1.0, least=25),
    Rule("duplicate_line_ratio", "n_dup_lines", "n_lines", 0.0, 0.4),
)

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words", "n_marks",
)


def covered_by_repeats(tokens: Column, size: int = REPEAT_WINDOW) -> Column:
    """Number of words in windows of ``size`` words that the text has more than once."""
    starts = F.sequence(F.lit(0), F.size(tokens) - size)
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(size)]))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda ws, x, k: (F.get(ws, k - 1)["h"] == x["h"]) | (F.get(ws, k + 1)["h"] == x["h"])
        repeated = bind(ordered, lambda ws: F.filter(ws, lambda x, k: F.coalesce(same(ws, x, k), F.lit(False))))
        at = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        new = lambda p: F.transform(p, lambda x, k: F.least(F.coalesce(F.get(p, k + 1) - x, F.lit(size)), F.lit(size)))
        return F.aggregate(bind(at, new), F.lit(0), lambda total, n: total + n)

    counted = bind(
        windows,
        lambda hashes: F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(0),
    )
    return F.when(F.size(tokens) > size, counted).otherwise(0)


def measures(text: Column, stop_words: Sequence[str], has_list: Column) -> Column:
    """Struct of the measures that rules refer to; all zero for a null text.

    Stop words are null unless ``has_list``.
    """
    text = F.coalesce(text, F.lit(""))
    count = lambda chars: F.regexp_count(text, F.lit(f"[{chars}]"))
    is_stop_word = lambda w: F.btrim(F.lower(w), F.lit(PUNCTUATION)).isin(*stop_words)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def measured(tokens: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": count(SYMBOLS),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": covered_by_repeats(tokens),
            "n_lines": F.size(lines),
            "n_stop_words": F.when(has_list, F.size(F.filter(tokens, is_stop_word))),
            "n_marks": count("!?"),
        }
        return F.struct(*[v.cast("long").alias(k) for k, v in values.items()])

    return bind(words(text), lambda tokens: bind(lines, lambda ls: measured(tokens, ls)))


def passes(rule: Rule) -> Column:
    value = F.col(rule.measure) / F.greatest(F.col(rule.per), F.lit(1)) if rule.per else F.col(rule.measure)
    within = value.between(rule.low, rule.high)
    within = within | (F.col(rule.per) < rule.least) if rule.per and rule.least else within
    return F.coalesce(within, F.lit(True))


def apply_quality_rules(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = tuple(sorted({w for ws in STOP_WORDS.values() for w in ws.split()})),
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add the measures, ``base_failed``, ``failed_rules`` and ``kept`` to each row.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in five-word windows that recur in the text.
    ``failed_rules`` names the rules that the document breaks; ``kept`` is true
    if it passes everything. A null or empty text has no words and fails.
    Stop words are known in a few languages only. They are counted where ``lang``
    names one of these (as in "en" or "en-GB"); ``n_stop_words`` is null, and no
    rule asks for any, in other languages, in an unknown one and without that column.
    Rows are judged one by one, so order, ties and repeated rows don't matter,
    and columns of ``docs`` with the names above are replaced.
    """
    spoken = F.lower(F.split_part(F.translate(F.col(lang), "_", "-"), F.lit("-"), F.lit(1))) if lang in docs.columns else F.lit("")
    known = F.coalesce(spoken.isin(*STOP_WORDS), F.lit(False))
    measured = spread(docs, measures(F.col(text), stop_words, known), MEASURES)
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    broken = F.array_compact(F.array(*[F.when(~passes(r), F.lit(r.name)) for r in rules])) if rules else F.array()
    judged = measured.withColumns({"base_failed": base, "failed_rules": broken.cast("array<string>")})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def good_documents(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their own columns only."""
    added = [*MEASURES, "base_failed", "failed_rules", "kept"]
    return with_own_columns(docs, added, lambda d: apply_quality_rules(d, **settings).where("kept"))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return apply_quality_rules(docs).drop("text", "lang")
