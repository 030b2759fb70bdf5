"""Tokens of documents, attributed to the sections that they come from.

Each document is encoded once as a whole. Byte-level tokens cover the text
without gaps, so their running lengths are their spans; the spans are joined
with the intervals of the sections. A token that crosses a border belongs to the
section in which it begins.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from givelens.llm.bpe import ship_file
from givelens.sources.tables import read_table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The splitter runs out of stack on much longer runs of white space, so these are cut out first.
LONG_BLANK = regex.compile(r"\p{White_Space}{10000,}+")

#: Section of tokens that begin in none of the given ones.
OTHER = "other"


class RankFile:
    """Encoder of a file of token ranks, and the number of bytes of each token."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)
        self.split = tiktoken.Encoding("split", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Token ids of a text.

        The splitter makes one piece of a run of white space, but leaves its last
        character to the word that follows. Long runs are handled here likewise.
        """
        ids, at = [], 0
        for run in LONG_BLANK.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            ids += self.split.encode_ordinary(text[at:run.start()]) + self.whole.encode_ordinary(text[run.start():end])
            at = end
        return ids + self.split.encode_ordinary(text[at:] if at else text)


@lru_cache(maxsize=2)
def rank_file(name: str) -> RankFile:
    """The shipped file of this name."""
    return RankFile(SparkFiles.get(name))


def tokens_by_section(text: str, starts: np.ndarray, ranks: RankFile) -> np.ndarray:
    """Number of tokens that begin before the first section, and in each section.

    ``starts`` has the first byte of each section, in order.
    """
    sizes = ranks.sizes[np.array(ranks.encode(text), dtype=np.int64)]
    begins = np.cumsum(sizes) - sizes
    return np.bincount(np.searchsorted(starts, begins, side="right"), minlength=len(starts) + 1)


def count_tokens(docs: DataFrame, ranks_path: str, sections: Column, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``section_tokens`` (map of section to tokens) to each row.

    ``sections`` is an array of ``struct<section: string, start: int>`` with the
    character at which each section begins; a section goes on to the next one,
    and sections of one name are added up. Tokens before the first section
    count as "other". A null text has no tokens, null ``sections`` are none.
    Texts may have any length. Rows are counted one by one; columns of ``docs`` with the names above are
    replaced.
    """
    name = ship_file(docs.sparkSession, ranks_path)

    @F.arrow_udf("map<string, long>")
    def count(texts: pa.Array, lists: pa.Array) -> pa.Array:
        ranks = rank_file(name)
        found = []
        for value, parts in zip(texts.to_pylist(), lists.to_pylist()):
            value = value or ""
            parts = sorted(parts or [], key=lambda p: p["start"])
            at = np.array([p["start"] for p in parts], dtype=np.int64)
            if not value.isascii() and len(at):  # from characters to bytes
                wide = np.frombuffer(value.encode("utf-32-le", "replace"), dtype=np.uint32)
                ends = np.concatenate([[0], np.cumsum(1 + (wide > 0x7F) + (wide > 0x7FF) + (wide > 0xFFFF))])
                at = ends[np.minimum(at, len(wide))]
            total: dict[str, int] = {}
            for section, n in zip([OTHER, *(p["section"] for p in parts)], tokens_by_section(value, at, ranks).tolist()):
                if n:
                    total[section or OTHER] = total.get(section or OTHER, 0) + n
            found.append(list(total.items()))
        return pa.array(found, pa.map_(pa.string(), pa.int64()))

    counted = docs.withColumn("section_tokens", count(F.col(text), sections))
    total = F.aggregate(F.map_values("section_tokens"), F.lit(0).cast("long"), lambda a, n: a + n)
    return counted.withColumn("n_tokens", total)


def title_and_body(text: Column) -> Column:
    """Two sections: the first line, and the lines after it."""
    line_end = F.locate("\n", text)
    part = lambda name, start: F.struct(F.lit(name).alias("section"), start.alias("start"))
    title = part("title", F.lit(0))
    return F.when(line_end > 0, F.array(title, part("body", line_end))).otherwise(F.array(title))


def token_count_job(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Tokens of every document, in all, in its title line and in its body."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = count_tokens(docs, path, title_and_body(F.col("text")))
    part = lambda name: F.coalesce(F.element_at("section_tokens", name), F.lit(0)).alias(f"{name}_tokens")
    return counted.select("doc_id", "n_tokens", part("title"), part("body"))
