"""Shared pieces of the corpus operators: words, text blocks, stored tables."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessella.session import new_table_path

BLOCK_BYTES = 8 << 20


def byte_texts(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """The UTF-8 bytes of an Arrow string column, null as empty.

    ``bytes.split()`` on them cuts at exactly the characters space and \\t to
    \\r, and ``bytes.lower()`` changes exactly A to Z.
    """
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id's decimal text, modulo ``divisor``: a stable split of the documents."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    This cuts the lineage: a lost executor costs a read, not a new computation.
    """
    path = new_table_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Documents (doc_id, text, block) dealt at random to blocks of about ``block_bytes`` text, and the number of blocks.

    A block fits in one task whatever the size of the corpus, because their
    number follows the total length of the texts.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = total // block_bytes + 1
    return docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int").alias("block")), count
