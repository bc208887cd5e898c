"""Corpus operators applied to whole tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm import decontaminate, divergence, embeddings, mixing, ppm, ranking, repeats, simhash, token_counts, token_files, toxicity, warc, weighted_fingerprints
from tessella.session import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, up to four differing bits."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2,048."""
    return token_counts.token_counts(read(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json"), limit=2048)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token-id files in doc_id order, read back and summed up per document."""
    return token_files.token_files(read(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"), end_id=2)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without passages of 13 words or more that an earlier document has."""
    kept = repeats.remove_repeats(read(spark, tables_dir, "documents"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units in it."""
    return decontaminate.contaminated(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back, repeated payloads as revisits."""
    records = warc.archive_pages(read(spark, tables_dir, "pages"))
    return records.select(warc.page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", warc.page_id("refers_to").alias("refers_to"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from nine tenths of them."""
    return ppm.score_documents(read(spark, tables_dir, "documents"), folds=10)


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: cosine of 0.9 or more."""
    return embeddings.near_duplicates(read(spark, tables_dir, "embeddings"), cosine=0.9)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix of half again as many words as the documents have, sources weighing 3, 1, 2 in turn."""
    taken = mixing.mix(read(spark, tables_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels."""
    return toxicity.toxicity(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"), folds=5)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranking.ranked(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), k=50)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return divergence.source_divergence(read(spark, tables_dir, "documents"), fewest_docs=3, top_terms=200)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, set against an edited copy and the next document."""
    return weighted_fingerprints.fingerprint_documents(read(spark, tables_dir, "documents"))
