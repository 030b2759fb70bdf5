"""Prepare a corpus for training: filter, remove copies and repeats, mix, encode.

``STAGES`` lists the stages in order. Each takes the session, the documents that
the stage before kept, and the folder of the tables. ``run`` applies them all,
writing each result to the folder of checkpoints before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from givelens.llm.bpe import decode_bpe, default_tokenizer, encode_bpe
from givelens.llm.mixing import draw_mix
from givelens.llm.quality import good_documents
from givelens.llm.repeats import without_repeats
from givelens.llm.simhash import drop_near_copies
from givelens.session import scratch_dir
from givelens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return good_documents(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with nearly the same fingerprint."""
    return drop_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without long passages that an earlier one has."""
    return without_repeats(docs)


def draw_target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target shares."""
    return draw_mix(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    path = default_tokenizer()
    return decode_bpe(encode_bpe(docs, path), path).select("doc_id", "lang", "source", "n_tokens", "ids", "decoded")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("target mix", draw_target_mix),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents in ``sf_dir`` that all stages keep."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
