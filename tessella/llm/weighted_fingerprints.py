"""Fingerprints of documents by consistent weighted sampling.

A document is a set of words weighted by their counts. Each of many samplers
picks one word together with a level of its weight, led only by gamma-distributed
numbers that depend on the word and the sampler. Two documents get the same
pick with a chance equal to their generalised Jaccard similarity: the sum of
the lesser weights over the sum of the greater ones. So the share of equal
picks in two fingerprints estimates how alike the texts are, without either text.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Samples in a fingerprint; each takes 16 bits, four hex digits.
SAMPLES = 64
#: Words of documents that are sampled at once, each with all samples.
WORDS_AT_ONCE = 50_000
#: Words whose picks a task remembers, half a kilobyte each.
WORDS_KEPT = 150_000
#: Text in a block of neighbouring documents, and the most blocks; beyond them blocks get larger.
BLOCK_BYTES, MOST_BLOCKS = 32 << 20, 100_000


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers, the same for equal ones."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def picks(words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each weighted word (hash) and sampler, its rank as a candidate in the upper 32 bits and its pick in the lower ones.

    With r and c drawn from Gamma(2, 1) and b from (0, 1), a weight w lies on
    level t = floor(ln w / r + b), and the least of ln c - r (t - b + 1) is picked.
    """
    first = mixed(words[:, None] + np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    second = mixed(first + np.uint64(0x9E3779B97F4A7C15))

    def uniform(source: np.ndarray, shift: int) -> np.ndarray:
        return ((source >> np.uint64(shift)).astype(np.uint32) & np.uint32(0x7FFFFF)).astype(np.float32) * np.float32(2**-23) + np.float32(2**-24)

    r = -np.log(uniform(first, 0) * uniform(first, 24))
    log_c = np.log(-np.log(uniform(second, 0) * uniform(second, 24)))
    b = uniform(first ^ (second << np.uint64(11)), 40)
    level = np.floor(np.log(weights).astype(np.float32)[:, None] / r + b)
    rank = (log_c - r * (level - b + 1)).view(np.uint32)
    rank = np.where(rank >> 31, ~rank, rank | np.uint32(1 << 31))  # floats in order as whole numbers
    pick = mixed(first + level.astype(np.int64).view(np.uint64)) >> np.uint64(32)
    return rank.astype(np.uint64) << np.uint64(32) | pick


class Picks(dict):
    """The picks of words that occur once, by their row in ``table``; computed when first met."""

    def __init__(self) -> None:
        self.table = np.empty((0, SAMPLES), np.uint64)
        self.hashes: list[int] = []

    def __missing__(self, word: bytes) -> int:
        self.hashes.append(xxhash.xxh3_64_intdigest(word))
        self[word] = row = len(self)
        return row

    def rows(self, counts: list[Counter]) -> np.ndarray:
        """The table's rows for all words of some documents in turn, repeated words in rows of their own at its end."""
        if len(self) > WORDS_KEPT:
            self.clear()
            self.hashes.clear()
        known, size = len(self), sum(map(len, counts))
        rows = np.fromiter(map(self.__getitem__, chain.from_iterable(counts)), np.int64, size)
        times = np.fromiter(chain.from_iterable(c.values() for c in counts), np.int64, size)
        repeated, which = np.unique(np.stack([rows, times])[:, times > 1], axis=1, return_inverse=True)
        rows[times > 1] = len(self) + which
        end = len(self) + repeated.shape[1]
        if end > len(self.table):
            self.table = np.concatenate([self.table[:known], np.empty((end * 5 // 4 - known, SAMPLES), np.uint64)])
        words = np.array([*self.hashes[known:], *map(self.hashes.__getitem__, repeated[0].tolist())], np.uint64)
        weights = np.r_[np.ones(len(self) - known), repeated[1]]
        for at in range(0, len(words), 1024):
            self.table[known + at : min(known + at + 1024, end)] = picks(words[at : at + 1024], weights[at : at + 1024])
        return rows


def fingerprints(texts: Sequence[str], known: Picks | None = None) -> np.ndarray:
    """One row of ``SAMPLES`` 16-bit picks per text; all 0 for a text without words."""
    known = Picks() if known is None else known
    counts = [Counter(t.encode().lower().split()) for t in texts]
    rows, result, start = known.rows(counts), np.zeros((len(texts), SAMPLES), np.uint16), 0
    for i, size in enumerate(map(len, counts)):
        if size:
            parts = [known.table[rows[at : min(at + 20_000, start + size)]].min(axis=0) for at in range(start, start + size, 20_000)]
            result[i] = (np.min(parts, axis=0) & np.uint64(0xFFFF)).astype(np.uint16)
            start += size
    return result


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated similarity of two texts: the share of equal picks of their fingerprints."""
    return float((a == b).mean())


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by the beginning of another one."""
    cut = len(text) // 4
    return text[: len(text) - cut] + following[:cut]


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of block and document; the last row of a block only serves the one before it."""
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]

    def compared(rows: list[dict]) -> list[tuple]:
        """Results of all rows but the last, which may lack its successor."""
        texts = [r["text"] or "" for r in rows]
        follows = [a["doc_id"] is not None and a["block"] == b["block"] for a, b in zip(rows, rows[1:], strict=False)]
        changed = [edited(a, b if f else "") for a, b, f in zip(texts, texts[1:], follows, strict=False)]
        own, other = fingerprints(texts, known), fingerprints(changed, known)
        return [
            (r["doc_id"], len(t), hashlib.sha256(c.encode()).hexdigest(), p.tobytes().hex(), q.tobytes().hex(), likeness(p, q), likeness(p, n) if f else None)
            for r, t, c, p, q, n, f in zip(rows, texts, changed, own, other, own[1:], follows, strict=False)
            if not r["ahead"]
        ]

    known, held, size = Picks(), [], 0
    for batch in batches:
        for row in batch.to_pylist():
            held.append(row)
            size += len(row["text"] or "") // 8 + 1
            if size > WORDS_AT_ONCE and len(held) > 1:
                out = compared(held)
                held, size = held[-1:], len(row["text"] or "") // 8 + 1
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)
    if held:
        out = compared([*held, {"doc_id": None, "text": None, "block": None, "ahead": True}])
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)


def neighbour_blocks(docs: DataFrame) -> DataFrame:
    """Documents cut into blocks by doc_id: doc_id, text, block, ahead.

    The first document of each block is also put behind the last one of the
    block before (``ahead``), and that of the first block behind the last of all.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = min(size // BLOCK_BYTES + 1, MOST_BLOCKS)
    ranks = [i / count for i in range(count)]
    bounds = np.array(sorted(set(docs.agg(F.percentile_approx("doc_id", ranks, 10 * count + 1000)).first()[0] or [0])), np.int64)
    least = docs.agg(F.min("doc_id")).first()[0]
    bounds[0] = bounds[0] if least is None else least

    @F.arrow_udf("array<int>")
    def blocks(doc_ids: pa.Array, spread: pa.Array) -> pa.Array:
        known = doc_ids.fill_null(int(bounds[0])).to_numpy()
        at = np.searchsorted(bounds, known, "right") - 1
        first = bounds[at] == known
        rows = zip(at.tolist(), first.tolist(), doc_ids.is_valid().to_pylist(), spread.to_pylist(), strict=True)
        return pa.array([[s % len(bounds)] if not valid else [a, (a - 1) % len(bounds)] if f else [a] for a, f, valid, s in rows], pa.list_(pa.int32()))

    dealt = docs.select("doc_id", "text", F.posexplode(blocks("doc_id", F.xxhash64("text"))).alias("ahead", "block"))
    return dealt.withColumn("ahead", F.col("ahead") == 1).repartitionById(len(bounds), "block").sortWithinPartitions("block", "ahead", "doc_id", "text")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents (doc_id, text), set against an edited copy and the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next. Words lie between ASCII white space, A to Z
    lower-cased, and weigh as often as they occur. The edited copy has its last
    quarter replaced by the beginning of the next document by doc_id, after the
    last one the first. Null texts are empty; texts without words have equal
    fingerprints. Repeated rows follow each other. Rows without a doc_id have no
    next document: their copy is cut short and near_next is null. Other columns
    are ignored.
    """
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return neighbour_blocks(docs).mapInArrow(compare_neighbours, schema)
