"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has bit i set when more than half of its word
shingles have bit i set in their 64-bit hash, so texts that share most
shingles differ in few bits. Close fingerprints are found by pigeonhole: the
64 bits are cut into two more blocks than the allowed distance, and two
fingerprints within that distance agree in at least two whole blocks. They
therefore meet under one of the keys made of two blocks, where the real
distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.llm.components import connected_components
from tessella.llm.text import byte_texts, stored

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 18
#: Buckets up to this size are compared position by position, all at once.
SMALL_BUCKET = 24


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of one text, 0 if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    last = ends[min(shingle_words, len(words)) - 1 :]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(last), SHINGLES_AT_ONCE):
        part = last[at : at + SHINGLES_AT_ONCE]
        hashes = [digest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts[at : at + len(part)], part, strict=True)]
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Columns doc_id and fingerprint (the 64 bits as a signed long) for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in byte_texts(batch["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def block_masks(max_bits: int) -> list[int]:
    """Bit masks of every pair of blocks, as signed longs."""
    cuts = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def star_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links (first, other) that connect what is connected within one bucket.

    Walks outwards from a fingerprint and compares only with those not yet
    reached, so a dense group costs about one comparison a member and gives one link a member,
    not all its pairs.
    """
    links, left = [], prints
    while left.size:
        first, left = left[0], left[1:]
        edge = [first]
        while edge and left.size:
            near = np.bitwise_count(left ^ edge.pop()) <= max_bits
            found = left[near]
            if found.size:
                links += [(first, x) for x in found]
                edge += list(found)
                left = left[~near]
    return links


def bucket_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Links between fingerprints of equal key; ``keys`` must be sorted."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    found = []
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    for step in range(1, SMALL_BUCKET):
        a = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        if not a.size:
            break
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= max_bits]
        found.append(np.stack([prints[a], prints[a + step]], 1))
    for i in np.flatnonzero(sizes > SMALL_BUCKET):
        found.append(np.array(star_links(prints[starts[i] : starts[i] + sizes[i]], max_bits), np.uint64).reshape(-1, 2))
    return np.concatenate(found) if found else np.empty((0, 2), np.uint64)


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Columns a, b: links whose components are those of all pairs within ``max_bits``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: np.ndarray) -> pa.RecordBatch:
            _, key = np.unique(rows[:, :2], axis=0, return_inverse=True)
            ab = bucket_links(key.ravel(), np.ascontiguousarray(rows[:, 2]).view(np.uint64), max_bits).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(ab[:, 0]), pa.array(ab[:, 1])], ["a", "b"])

        rest = np.empty((0, 3), np.int64)
        for batch in batches:
            rows = np.concatenate([rest, np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], 1)])
            if not len(rows):
                continue
            open_bucket = int(np.argmax((rows[:, :2] == rows[-1, :2]).all(axis=1)))  # may go on in the next batch
            if open_bucket:
                yield links(rows[:open_bucket])
            rest = rows[open_bucket:]
        if len(rest):
            yield links(rest)

    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(m).alias("key")) for i, m in enumerate(block_masks(max_bits))]))
    keyed = distinct.select(keys.alias("k"), "fingerprint").select("k.pair", "k.key", "fingerprint")
    spread = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keyed.repartition(spread, "pair", "key").sortWithinPartitions("pair", "key", "fingerprint").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Takes doc_id and text and returns one row per input row: doc_id,
    fingerprint (16 hex digits), component_id (smallest doc_id of the group).
    Null, empty and blank texts have fingerprint zero and are grouped like any
    other; a text with fewer words than a shingle is hashed whole. Rows without
    a doc_id keep a null one and never name a group. Other columns are ignored.

    Equal fingerprints collapse before the search, so exact copies cost nothing there.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash_prints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(first, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of each near-duplicate group with all its columns: the one of smallest doc_id.

    Groups are those of ``near_duplicates``. Rows are told apart by a number of
    their own, so repeated rows and rows without a doc_id keep one as well; a
    row with a doc_id goes before one without.
    """
    rows = stored(docs.withColumn("row_number", F.monotonically_increasing_id()), "numbered_rows")
    groups = near_duplicates(rows.select(F.col("row_number").alias("doc_id"), "text"), shingle_words, max_bits)
    named = groups.select(F.col("doc_id").alias("row_number"), "component_id").join(rows.select("row_number", F.col("doc_id").alias("name")), "row_number")
    first = F.min(F.struct(F.isnull("name"), "name", "row_number")).alias("first")
    kept = named.groupBy("component_id").agg(first).select(F.col("first.row_number").alias("kept"), "component_id")
    copies = stored(named.join(kept, "component_id").where("row_number != kept").select("row_number"), "near_duplicates")
    return rows.join(copies, "row_number", "left_anti").select(*docs.columns)
