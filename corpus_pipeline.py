"""From raw documents to token files for training.

Each stage is a function of (spark, docs, tables_dir). It works on all that
the stage before it kept and returns rows with the columns of ``documents``;
the last one returns what its token files hold of each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessella.llm import decontaminate, mixing, simhash, token_files, toxicity
from tessella.llm.queries import read, tokenizer
from tessella.llm.text import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more, also those without a doc_id. Null texts aren't toxic."""
    return toxicity.without_toxic(docs, read(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the smallest doc_id, once if repeated. Texts without words are one group."""
    return simhash.without_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also those without a doc_id."""
    return decontaminate.without_leaks(docs, read(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents as often as the sources' target weights ask for; repeats are rows of their own."""
    return mixing.mixed(docs, weights=(3, 1, 2), share=1.5, most=2.0)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token files and return what they hold: doc_id, start, n_tokens, ids_crc32."""
    return token_files.token_files(docs, tokenizer("byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``, each to the stored result of the one before."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
