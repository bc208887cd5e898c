"""Language-model scores by prediction by partial matching.

The model predicts every byte of a text from the bytes before it, across words.
A trie holds how often each byte followed each context. If a byte never followed
the longest context, the model pays for an escape and tries the next shorter one, leaving
out the bytes that the longer context would have offered.

On top of the trained trie, the model adapts to each text: words it has had
already are offered first, and the trie is asked after an escape.

The trie is never in one place. Each block of documents asks for the chances of
the distinct runs of bytes it has, with their counts; the runs are spread by
the end of their context, so that one task knows all that followed it; and the
chances go back to the block, which scores its texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.llm.text import byte_texts, remainder, stored, text_blocks

#: Longest context in bytes; with the byte predicted it fits one 64-bit number.
ORDER = 4
#: Taken from the count of every byte seen in a context and given to the escape.
DISCOUNT = 0.5
#: The same for the words that a text has had, and the weight of the trie in words.
OWN_DISCOUNT, TRIE_WEIGHT = 0.9, 30
#: The token that ends a document: a byte that no UTF-8 text holds.
END = b"\xff"
BLOCK_BYTES = 12 << 20
#: Most parts of the trie, and bytes of text that a task takes apart at once.
MOST_PARTS, PIECE_BYTES = 1024, 1 << 20
ANSWER = "bucket int, block int, grams binary, numbers binary"


def grams_of(words: list[bytes], before: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the words, a space after each included: context and byte as one number; and where words start."""
    text = np.frombuffer(before + b" ".join(words) + b" ", np.uint8).astype(np.uint64)
    grams = text[ORDER:].copy()
    for back in range(1, ORDER + 1):
        grams |= text[ORDER - back : -back] << np.uint64(8 * back)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    return grams, np.cumsum(sizes) - sizes


def pieces(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The grams of a text piece by piece: grams, and where words start.

    Before the text stand spaces, before a further piece of it the end of the last one.
    """
    before = b" " * ORDER
    for at in range(0, len(words), PIECE_BYTES // 8):
        part = words[at : at + PIECE_BYTES // 8]
        yield grams_of(part, before)
        before = (before + b" ".join(part[-ORDER:]) + b" ")[-ORDER:]


class GramCounts:
    """Counts of distinct grams, gathered piece by piece."""

    def __init__(self) -> None:
        self.open: list[np.ndarray] = []
        self.size, self.grams, self.counts = 0, np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def add(self, grams: np.ndarray) -> None:
        self.open.append(grams)
        self.size += len(grams)
        if self.size > PIECE_BYTES:
            self.settle()

    def settle(self) -> None:
        grams, counts = np.unique(np.concatenate([*self.open, self.grams[:0]]), return_counts=True)
        self.grams, at = np.unique(np.concatenate([self.grams, grams]), return_inverse=True)
        self.counts = np.bincount(at, np.concatenate([self.counts, counts]), len(self.grams))
        self.open, self.size = [], 0


def last_bytes(x: np.ndarray, count: int) -> np.ndarray:
    return x & np.uint64((1 << 8 * count) - 1)


def log_chances(grams: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 of each byte's chance after its context.

    ``grams`` are distinct and complete for each pair of last context bytes;
    ``pairs`` has the counts of the whole corpus by one context byte.
    Of T countings of q different bytes still open in a context, a byte seen c
    times gets (c - DISCOUNT) / T and the escape DISCOUNT * q / T.
    """
    result, open_ = np.zeros(len(grams)), np.ones(len(grams), bool)

    def level(count: np.ndarray, total: np.ndarray, kinds: np.ndarray) -> None:
        """Settle what was seen here; the rest pays the escape, unless nothing is left to offer."""
        hit, pay = open_ & (count > 0), open_ & (count == 0) & (kinds > 0)
        result[hit] += np.log10((count[hit] - DISCOUNT) / total[hit])
        result[pay] += np.log10(DISCOUNT * kinds[pay] / total[pay])
        open_[hit] = False

    seen = longer = None  # entries that followed the next longer context, and that context for each gram
    single = pairs.sum(axis=0)
    for order in range(ORDER, -1, -1):
        entries, at = np.unique(last_bytes(grams, order + 1), return_inverse=True)
        if order >= 2:
            count = np.bincount(at, counts)
            contexts, owner = np.unique(entries >> np.uint64(8), return_inverse=True)
            total, kinds = np.bincount(owner, count), np.bincount(owner, count > 0)
        else:
            byte, before = (entries & np.uint64(255)).astype(int), (entries >> np.uint64(8)).astype(int)
            table = pairs if order else single[None, :]
            contexts, owner = np.unique(entries >> np.uint64(8), return_inverse=True)
            count, total, kinds = table[before, byte], table.sum(axis=1)[contexts.astype(int)], (table > 0).sum(axis=1)[contexts.astype(int)]
        total, kinds = total[owner[at]], kinds[owner[at]]
        if seen is not None:
            if order == 0:  # bytes that followed the one before, anywhere in the corpus
                followed = pairs > 0
                before = (last_bytes(grams, 2) >> np.uint64(8)).astype(int)
                total, kinds = total - (followed * single).sum(axis=1)[before], kinds - followed.sum(axis=1)[before]
            else:
                lower = np.searchsorted(entries, last_bytes(seen, order + 1))
                owners = np.searchsorted(longer[0], seen >> np.uint64(8))
                total = total - np.bincount(owners, count[lower], len(longer[0]))[longer[1]]
                kinds = kinds - np.bincount(owners, minlength=len(longer[0]))[longer[1]]
        level(count[at], total, kinds)
        seen, longer = entries[count > 0], (contexts, owner[at])
    result[open_] -= np.log10(max(1, 256 - int((single > 0).sum())))  # bytes never seen at all
    return result


def adapted(words: np.ndarray, scores: np.ndarray) -> float:
    """log10 chance of a text of word numbers, each offered again once it was there."""
    order = np.argsort(words, kind="stable")
    first = np.r_[True, words[order][1:] != words[order][:-1]]
    before = np.empty(len(words))
    before[order] = np.arange(len(words)) - np.maximum.accumulate(np.where(first, np.arange(len(words)), 0))
    new = before == 0
    escape = OWN_DISCOUNT * (np.cumsum(new) - new) + TRIE_WEIGHT
    chance = np.maximum(before - OWN_DISCOUNT, 0) + escape * 10.0**scores
    ahead = np.log10(escape) + scores  # the same where the trie's chance is too small for a number
    return float((np.where(chance > 0, np.log10(np.maximum(chance, 1e-300)), ahead) - np.log10(np.arange(len(words)) + TRIE_WEIGHT)).sum())


def gram_chances(asked: DataFrame, parts: int) -> DataFrame:
    """Turn the counts of grams that blocks ask for (see ``ANSWER``) into log10 chances, by the counts of all blocks."""

    def pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16)
        for batch in batches:
            for grams, counts in zip(batch["grams"].to_pylist(), batch["numbers"].to_pylist(), strict=True):
                total += np.bincount(last_bytes(np.frombuffer(grams, np.uint64), 2).astype(np.int64), np.frombuffer(counts), 1 << 16)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair].astype(np.int64))], ["pair", "n"])

    pairs = np.zeros((256, 256))
    for pair, n in asked.select("grams", "numbers").mapInArrow(pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():  # at most 65,536 rows
        pairs[pair >> 8, pair & 255] = n

    def reply(table: pa.Table) -> pa.Table:
        grams = [np.frombuffer(g, np.uint64) for g in table["grams"].to_pylist()]
        distinct, at = np.unique(np.concatenate(grams), return_inverse=True)
        counts = np.bincount(at, np.frombuffer(b"".join(table["numbers"].to_pylist())))
        chances = np.split(log_chances(distinct, counts, pairs)[at], np.cumsum([len(g) for g in grams])[:-1])
        return table.set_column(3, "numbers", pa.array([c.tobytes() for c in chances], pa.binary()))

    return asked.groupBy("bucket").applyInArrow(reply, ANSWER)


def score_documents(docs: DataFrame, folds: int = 10) -> DataFrame:
    """Score whole texts with a model of the documents outside one fold.

    Takes doc_id and text. The documents whose crc32(doc_id) leaves 0 modulo
    ``folds`` are held out; counts come from all others. A text is its words, A to Z in
    lower case, and an end token. Returns one row per input row: doc_id,
    held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    score (log10 chance of the text) and base_score (the same by word counts
    alone, each raised by 0.1). Null and empty texts are an end token alone.
    Rows without a doc_id are trained on. Other columns are ignored.
    """
    blocks, count = text_blocks(docs.withColumn("doc_id", F.col("doc_id").cast("long")), BLOCK_BYTES)
    blocks = blocks.withColumn("held_out", F.coalesce(remainder(F.col("doc_id"), folds) == 0, F.lit(False)))
    parts = min(count, MOST_PARTS)

    def own(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        """The block's words and grams with their counts in its training texts."""
        seen, other, trained, rest = Counter(), set(), GramCounts(), GramCounts()
        for text, held_out in zip(byte_texts(table["text"]), table["held_out"].to_pylist(), strict=True):
            words = [*text.lower().split(), END]
            (other if held_out else seen).update(words)
            for grams, _ in pieces(words):
                (rest if held_out else trained).add(grams)
        trained.settle()
        rest.settle()
        other -= seen.keys()
        new = np.setdiff1d(rest.grams, trained.grams, assume_unique=True)
        grams, counts = np.r_[trained.grams, new], np.r_[trained.counts, np.zeros(len(new))]
        bucket = (grams >> np.uint64(8) & np.uint64(0xFFFF)) * np.uint64(40503) % np.uint64(parts)
        order = np.argsort(bucket, kind="stable")
        bucket, cuts = bucket[order], np.flatnonzero(np.diff(bucket[order])) + 1
        blobs = [[x.tobytes() for x in np.split(v[order], cuts)] for v in (grams, counts)]
        n, m = len(seen) + len(other), len(cuts) + 1
        return pa.table({
            "word": pa.array([*seen, *other, *[None] * m], pa.binary()), "count": pa.array([*seen.values(), *[0] * (len(other) + m)], pa.int64()),
            "bucket": pa.array([None] * n + bucket[np.r_[0, cuts]].tolist(), pa.int32()), "block": pa.array([key[0].as_py()] * (n + m), pa.int32()),
            "grams": pa.array([None] * n + blobs[0], pa.binary()), "numbers": pa.array([None] * n + blobs[1], pa.binary())})

    def score(table: pa.Table, known: pa.Table) -> pa.Table:
        replies, lexicon = known.filter(pc.is_null(known["word"])), known.filter(pc.is_valid(known["word"]))
        place = {w: i for i, w in enumerate(lexicon["word"].to_pylist())}
        counts = lexicon["count"].to_numpy()
        seen, base = counts > 0, np.log10(counts + 0.1)
        grams = np.frombuffer(b"".join(replies["grams"].to_pylist()), np.uint64)
        order = np.argsort(grams)
        grams, chances = grams[order], np.frombuffer(b"".join(replies["numbers"].to_pylist()))[order]
        rows = []
        for text in byte_texts(table["text"]):
            words = [*text.lower().split(), END]
            trie = np.concatenate([np.add.reduceat(chances[np.searchsorted(grams, own_)], starts) for own_, starts in pieces(words)])
            at = np.fromiter(map(place.__getitem__, words), np.int64, len(words))
            rows.append((len(words), int(seen[at].sum()), float(base[at].sum()), adapted(at, trie)))
        return pa.table([table["doc_id"], table["held_out"], *(pa.array(c) for c in zip(*rows, strict=True))], ["doc_id", "held_out", "n_tokens", "n_known", "base", "score"])

    grouped = blocks.groupBy("block")
    counted = stored(grouped.applyInArrow(own, f"word binary, count long, {ANSWER}"), "block_counts")
    words = counted.where("word is not null").groupBy("word").agg(F.sum("count").alias("count"), F.collect_list("block").alias("blocks"))
    words = stored(words, "corpus_words")  # a word names each block once
    total, kinds = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    chances = gram_chances(counted.where("word is null").select("bucket", "block", "grams", "numbers"), parts)
    known = words.select("word", "count", F.explode("blocks").alias("block")).unionByName(chances.drop("bucket"), allowMissingColumns=True)
    sums = grouped.cogroup(known.groupBy("block")).applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double")
    return sums.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.log10(F.lit(total + 0.1 * (kinds + 1)))).alias("base_score"), "score")
