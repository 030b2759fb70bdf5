"""Find documents that are a known licence text, or that carry a licence notice.

Texts are brought to one canonical form (case, punctuation, copyright statements,
line breaks, equivalent spellings), and the digest of the entire form is looked up
among the digests of known licences.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from givelens.llm.license_texts import (
    EQUIVALENT_SPELLINGS, LICENSE_TEXTS, NOTICE_NAMES, NOTICE_STARTS, OTHER_TITLES, long_texts,
)
from givelens.operators.lookups import checked_broadcast
from givelens.sources.tables import read_table

YEAR_TO_FILL_IN = r"(?:[<\[{]\s*)?(?:year|yyyy|19yy|19xx)\b(?:\s*[>\]}])?"

#: Statements whose end is known wherever lines break: a form to fill in, and the head of GNU licences.
COPYRIGHT_PHRASE = (
    r"all\s+rights\s+reserved"
    rf"|copyright\s+(?:(?:\(c\)|©)\s*)?{YEAR_TO_FILL_IN}[\s,]*[<\[{{][^>\]}}]*[>\]}}]"
    r"|copyright\s+\(c\)[\d,\s]+free\s+software\s+foundation\b[\s\S]{0,200}?(?=everyone\s+is\s+permitted)"
)

#: A line that begins with "copyright" and (c), © or a year, or with one of these signs, or a
#: paragraph's first line that has "copyright" in front and a year at its end. The statement may
#: run on for two lines, if a blank line follows and they don't begin a licence.
COPYRIGHT_LINE = (
    r"(?m)^(?:(?<![^\n]\n)copyright\b(?=[^\n]*\b(?:19|20)\d\d[ \t.]*+$)"
    r"|[^\p{L}\p{N}\n(©]*+(?:copyright\b[ \t:]*+(?:\(c\)|©|(?=(?:19|20)\d\d))|©|\(c\)(?=[ \t]*+(?:19|20)\d\d)))"
    rf"(?!\s*+(?:_|{YEAR_TO_FILL_IN}))[^\n]*+"
    r"(?:(?:\n(?![ \t]*+(?:permission|redistribution|licen[cs]ed|this|everyone)\b)(?=[^\n]*?\p{L})[^\n]*+){1,2}(?=\n[ \t]*+\n))?"
)

#: Holders that a licence names in its terms.
NAMED_HOLDER = (
    r"(neither the names? of |this software is provided by |in no event shall )"
    r".{1,200}?( nor the names? of (?:its|their|any) | as is | be liable )"
)

#: Numbers of clauses that copies often mark with a star or a dash instead.
CLAUSE_NUMBER = r"\b[1-4] (?=redistributions (?:of|in) |neither the name|the origin of this |altered source |this notice may )"


def canonical_lines(text: Column) -> Column:
    """The text in lower case without copyright statements and punctuation, with its line breaks."""
    form = F.regexp_replace(F.lower(text), COPYRIGHT_PHRASE, "")
    form = F.regexp_replace(form, COPYRIGHT_LINE, "")
    return F.regexp_replace(form, r"[^\p{L}\p{N}\n]++", " ")


def usual_spelling(form: Column) -> Column:
    for spelling, usual in EQUIVALENT_SPELLINGS.items():
        form = F.replace(form, F.lit(spelling), F.lit(usual))
    return form


def in_one_line(lines: Column) -> Column:
    """Canonical lines as words with one blank between them, in their usual spelling."""
    return usual_spelling(F.trim(F.regexp_replace(lines, r"[ \n]++", " ")))


def without_details(form: Column) -> Column:
    """A canonical text in one line without what differs between copies of a licence: its holders, and numbers of clauses."""
    return F.regexp_replace(F.regexp_replace(form, NAMED_HOLDER, "$1$2"), CLAUSE_NUMBER, "")


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license_id, text``: the built-in texts, the short ones with and without their usual titles."""
    rows = long_texts()
    for license_id, (title, text) in LICENSE_TEXTS.items():
        rows += [(license_id, text)] + [(license_id, f"{t}\n\n{text}") for t in (title, *OTHER_TITLES[license_id])]
    ids, texts = zip(*rows)
    return spark.createDataFrame(pa.table({"license_id": ids, "text": texts}))


def notice_ids(lines: Column) -> Column:
    """Licences that an entire line of a canonical text names, sorted."""
    known = [
        c
        for license_id, names in NOTICE_NAMES.items()
        for name in names
        for start in NOTICE_STARTS
        for c in (in_one_line(canonical_lines(F.lit(f"{start} {name}"))), F.lit(license_id))
    ]
    found = F.transform(F.split(usual_spelling(lines), "\n"), lambda line: F.element_at(F.create_map(*known), F.trim(line)))
    return F.array_sort(F.array_distinct(F.array_compact(found)))


def text_digest(lines: Column) -> Column:
    """Digest of an entire canonical text; null if nothing is left of it."""
    return F.sha2(F.nullif(without_details(in_one_line(lines)), F.lit("")), 256)


def scan_licenses(docs: DataFrame, known: DataFrame | None = None, text: str = "text") -> DataFrame:
    """Add ``text_digest``, ``license_id`` and ``notice_ids`` to each row.

    * ``text_digest``: SHA-256 of the canonical text; null if the text is null
      or nothing of it is left.
    * ``license_id``: the licence whose canonical text the entire text equals;
      null if none. If ``known`` gives one text two ids, the smaller counts.
    * ``notice_ids``: licences named by an entire line such as "Released under
      the MIT License."; empty if none.

    ``known`` has ``license_id`` and ``text``; without it the built-in texts
    are taken. Repeated rows each get the same result, an empty table gives an
    empty one, and columns of ``docs`` with the names above are replaced.
    """
    lines = "__lines"
    known = known if known is not None else known_licenses(docs.sparkSession)
    digests = (
        known.groupBy(text_digest(canonical_lines(F.col("text"))).alias("__known"))
        .agg(F.min("license_id").alias("__license"))
        .where("__known is not null")
    )
    formed = docs.drop("license_id").withColumn(lines, canonical_lines(F.col(text)))
    formed = formed.withColumns({
        "text_digest": text_digest(F.col(lines)),
        "notice_ids": F.coalesce(notice_ids(F.col(lines)), F.array().cast("array<string>")),
    }).drop(lines)
    found = formed.join(checked_broadcast(digests), F.col("text_digest") == F.col("__known"), "left")
    return found.drop("__known").withColumnRenamed("__license", "license_id")


def license_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence and licence notices of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scan_licenses(docs).drop("text")
