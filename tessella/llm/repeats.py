"""Passages that repeat across documents, found by recompression.

Recompression shortens a word sequence step by step: a run of one word gets
one name, then neighbouring symbols get a joint name wherever a coin, tossed
by hashing their names, falls "left, right". A name depends only on the words
it covers and a few next to them, so equal passages get equal names inside. A
window of words can therefore occur in another document only if every name
settled inside the window does, and names that occur once rule out nearly all
windows. What is left is checked window by window.

Names are hashes of what they stand for, so all tasks give the same name
without asking each other; Spark brings names together to find the shared ones.
Documents are dealt to blocks, and a block sends each name once, however often
it holds it: a passage in every document makes one entry a block.
"""

from __future__ import annotations

from itertools import chain, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tessella.llm.text import byte_texts, text_blocks

ROUNDS = 4
NO_ID = np.iinfo(np.int64).max
EXCHANGE = "bucket long, block int, keys binary, least binary, several binary"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit names."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of a block's documents in one row, a gap after each document."""

    def __init__(self, texts: pa.ChunkedArray):
        self.words = [t.split() for t in byte_texts(texts)]
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.starts = np.cumsum(self.sizes + 1) - self.sizes - 1
        total = int((self.sizes + 1).sum())
        self.gap = np.zeros(total, bool)
        self.gap[self.starts + self.sizes] = True
        self.names = np.zeros(total, np.uint64)
        self.names[~self.gap] = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(self.words)), np.uint64, int(self.sizes.sum()))

    def window_starts(self, window: int) -> np.ndarray:
        """True where a whole window of one document starts."""
        counts = np.maximum(self.sizes - window + 1, 0)
        marks = np.zeros(len(self.gap) + 1, np.int8)
        some = counts > 0
        marks[self.starts[some]] += 1
        marks[(self.starts + counts)[some]] -= 1
        return np.cumsum(marks[:-1], dtype=np.int8).astype(bool)

    def window_names(self, starts: np.ndarray, window: int) -> np.ndarray:
        names = np.zeros(len(starts), np.uint64)
        for i in range(window):
            names = names * np.uint64(0x9E3779B97F4A7C15) + self.names[starts + i]
        return mix(names)


def recompress(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names after all rounds that fit a window, and the span [low, high) that settles each."""
    name, gap = words.names, words.gap
    if not len(name):
        return name, np.empty(0, np.int64), np.empty(0, np.int64)
    start = np.flatnonzero(np.r_[True, (name[1:] != name[:-1]) | gap[1:] | gap[:-1]])
    length = np.diff(np.r_[start, len(name)])
    name, gap = mix(name[start] + mix(length.astype(np.uint64))), gap[start]
    low, high = start - 1, start + length + 1  # where a run ends shows in the words beside it
    for bit in range(ROUNDS):
        right = (name >> np.uint64(bit) & np.uint64(1)).astype(bool)
        joined = np.r_[~right[:-1] & right[1:] & ~gap[:-1] & ~gap[1:], False]
        beside = np.clip(np.arange(len(name)) + np.where(right, -1, 1), 0, len(name) - 1)  # whose coin mattered
        low, high = np.minimum(low, low[beside]), np.maximum(high, high[beside])
        at = np.flatnonzero(joined)
        name[at] = mix(name[at] * np.uint64(0xD6E8FEB86659FD93) + name[at + 1])
        keep = np.r_[True, ~joined[:-1]]
        name, gap, low, high = name[keep], gap[keep], low[keep], high[keep]
    fits = ~gap & (high - low <= window)
    return name[fits], low[fits], high[fits]


def by_bucket(block: int, buckets: np.ndarray, keys: np.ndarray, *values: np.ndarray) -> pa.Table:
    """One row per bucket with its keys and what belongs to them; ``buckets`` must be sorted."""
    cuts = np.flatnonzero(buckets[1:] != buckets[:-1]) + 1
    found = buckets[np.r_[0, cuts]] if len(keys) else buckets
    columns = [pa.array([v.tobytes() for v in np.split(x, cuts)] if len(keys) else [], pa.binary()) for x in (keys, *values)]
    columns += [pa.array([None] * len(found), pa.binary())] * (3 - len(columns))
    return pa.table([pa.array(found.astype(np.int64)), pa.array([block] * len(found), pa.int32()), *columns], ["bucket", "block", "keys", "least", "several"])


def joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def lookup(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``keys`` that occur in ``sorted_keys``, and where there."""
    if not len(sorted_keys):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    mask = np.uint64((1 << 22) - 1)
    seen = np.zeros(1 << 22, bool)
    seen[sorted_keys & mask] = True
    maybe = np.flatnonzero(seen[keys & mask])
    where = np.minimum(np.searchsorted(sorted_keys, keys[maybe]), len(sorted_keys) - 1)
    hit = sorted_keys[where] == keys[maybe]
    return maybe[hit], where[hit]


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove words in passages that an earlier document also has.

    Takes doc_id and text. A word goes if a window of ``window`` consecutive
    words over it also occurs in a document with a smaller doc_id. Returns one
    row per input row: doc_id, n_words, n_removed, and the kept words joined
    by spaces as ``kept`` (bytes). Null, empty and shorter texts lose nothing. Rows without
    a doc_id come after all others, and rows of equal doc_id don't affect each
    other. Other columns are ignored.
    """
    blocks, count = text_blocks(docs)

    def short(names: np.ndarray) -> np.ndarray:
        """A bucket and 32 bits more: enough to tell names apart that a bucket's few may be taken for."""
        return (names >> np.uint64(32)) % np.uint64(count) << np.uint64(32) | names & np.uint64(0xFFFFFFFF)

    def own_names(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        names = np.unique(short(recompress(Words(table["text"]), window)[0]))
        return by_bucket(key[0].as_py(), names >> np.uint64(32), names.astype(np.uint32))

    def shared_names(table: pa.Table) -> pa.Table:
        """Tell each block which of its names other blocks have too."""
        lists = [np.frombuffer(k, np.uint32) for k in table["keys"].to_pylist()]
        names = np.sort(np.concatenate(lists))
        twice = np.unique(names[1:][names[1:] == names[:-1]])
        found = pa.array([x[np.isin(x, twice, assume_unique=True)].tobytes() for x in lists], pa.binary())
        return table.set_column(table.schema.get_field_index("keys"), "keys", found)

    def open_windows(key: tuple[pa.Scalar], table: pa.Table, shared: pa.Table) -> pa.Table:
        """Windows that no name rules out, their smallest doc_id here and whether there are others."""
        words = Words(table["text"])
        names, low, high = recompress(words, window)
        names = short(names)
        elsewhere = [np.frombuffer(k, np.uint32) | np.uint64(b << 32) for b, k in zip(shared["bucket"].to_pylist(), shared["keys"].to_pylist(), strict=True)]
        _, inverse, counts = np.unique(names, return_inverse=True, return_counts=True)
        alone = counts[inverse] == 1
        alone[lookup(np.sort(np.concatenate([np.empty(0, np.uint64), *elsewhere])), names)[0]] = False
        out = np.bincount(np.maximum(high[alone] - window, 0), minlength=len(words.gap) + 1) - np.bincount(low[alone] + 1, minlength=len(words.gap) + 1)
        at = np.flatnonzero(words.window_starts(window) & (np.cumsum(out[: len(words.gap)]) == 0))
        doc = ids(table)[np.searchsorted(words.starts, at, "right") - 1]
        found = words.window_names(at, window)
        bucket = (found >> np.uint64(32)) % np.uint64(count)
        order = np.lexsort((doc, found, bucket))
        found, doc, bucket = found[order], doc[order], bucket[order]
        first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]][: len(found)])
        several = doc[first] != doc[np.r_[first[1:], len(found)][: len(first)] - 1]
        return by_bucket(key[0].as_py(), bucket[first], found[first], doc[first], several)

    def first_documents(table: pa.Table) -> pa.Table:
        """Tell each block the smallest doc_id of its windows where that isn't its only one."""
        lists = [[np.frombuffer(v, t) for v in table[c].to_pylist()] for c, t in (("keys", "u8"), ("least", "i8"), ("several", "?"))]
        windows, inverse = np.unique(np.concatenate(lists[0]), return_inverse=True)
        least = np.full(len(windows), NO_ID)
        np.minimum.at(least, inverse, np.concatenate(lists[1]))
        first = np.split(least[inverse], np.cumsum([len(x) for x in lists[0]])[:-1])
        keep = [s | (a < b) for a, b, s in zip(first, *lists[1:], strict=True)]
        return pa.table({
            "bucket": table["bucket"], "block": table["block"],
            "keys": pa.array([x[k].tobytes() for x, k in zip(lists[0], keep, strict=True)], pa.binary()),
            "least": pa.array([x[k].tobytes() for x, k in zip(first, keep, strict=True)], pa.binary()),
            "several": pa.array([None] * len(keep), pa.binary()),
        })

    def kept(table: pa.Table, repeats: pa.Table) -> pa.Table:
        words, doc_ids = Words(table["text"]), ids(table)
        keys, least = joined(repeats["keys"], "u8"), joined(repeats["least"], "i8")
        order = np.argsort(keys)
        starts = np.flatnonzero(words.window_starts(window))
        hit, where = lookup(keys[order], words.window_names(starts, window))
        starts = starts[hit]
        starts = starts[least[order][where] < doc_ids[np.searchsorted(words.starts, starts, "right") - 1]]
        marks = np.zeros(len(words.gap) + 1, np.int32)
        marks[starts] += 1
        marks[starts + window] -= 1
        gone = np.cumsum(marks[:-1]) > 0
        removed, texts = [], []
        for w, a in zip(words.words, words.starts.tolist(), strict=True):
            g = gone[a : a + len(w)]
            removed.append(int(g.sum()))
            texts.append(b" ".join(compress(w, (~g).tolist()) if removed[-1] else w))
        return pa.table({"doc_id": table["doc_id"].cast(pa.int64()), "n_words": words.sizes, "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(texts, pa.binary())})

    grouped = blocks.groupBy("block")
    shared = grouped.applyInArrow(own_names, EXCHANGE).groupBy("bucket").applyInArrow(shared_names, EXCHANGE)
    windows = grouped.cogroup(shared.groupBy("block")).applyInArrow(open_windows, EXCHANGE)
    repeats = windows.groupBy("bucket").applyInArrow(first_documents, EXCHANGE)
    return grouped.cogroup(repeats.groupBy("block")).applyInArrow(kept, "doc_id long, n_words long, n_removed long, kept binary")


def ids(table: pa.Table) -> np.ndarray:
    return table["doc_id"].cast(pa.int64()).fill_null(int(NO_ID)).to_numpy()
