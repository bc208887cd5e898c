"""Token counts of documents under a byte-pair vocabulary, without encoding them.

Byte-pair merging starts from a word's single symbols and each merge joins two
neighbours into one, so the number of tokens is the number of symbols minus
the number of merges. No token id is ever looked up. Tokens never reach across
white space, so each distinct word is merged once per task.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words remembered at once; beyond them a task starts afresh, so memory stays bounded.
WORDS_KEPT = 1_000_000
#: Words between white space; Latin letters stand alone where ASCII punctuation follows, so that they are merged once with and without.
WORDS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ɏ]++(?=[\x20\x09-\x0D!-&(-/:-@\[-`{-~]|\Z)|[^\x20\x09-\x0D]+")


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols left when no adjacent pair has a merge rank any more.

    The symbols form a linked list. A heap holds the ranked adjacent pairs;
    the pair of lowest rank, leftmost first, is merged next, and entries whose
    symbols have changed meanwhile are skipped.
    """
    count = len(symbols)
    after, before = list(range(1, count + 1)), list(range(-1, count - 1))
    heap = [(ranks[p], i, *p) for i, p in enumerate(zip(symbols, symbols[1:], strict=False)) if p in ranks]
    heapq.heapify(heap)
    left = count
    while heap:
        _, i, a, b = heapq.heappop(heap)
        j = after[i]
        if j >= count or symbols[i] != a or symbols[j] != b:
            continue
        symbols[i], symbols[j] = a + b, ""
        left -= 1
        after[i] = k = after[j]
        if k < count:
            before[k] = i
            if (pair := (symbols[i], symbols[k])) in ranks:
                heapq.heappush(heap, (ranks[pair], i, *pair))
        if (h := before[i]) >= 0 and (pair := (symbols[h], symbols[i])) in ranks:
            heapq.heappush(heap, (ranks[pair], h, *pair))
    return left


class WordCounter(dict):
    """Tokens of a word without white space, computed when first asked for."""

    def __init__(self, vocabulary: str):
        rules = json.loads(vocabulary)
        model = rules["model"]
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.ranks = {p: i for i, p in enumerate(pairs)}
        self.known, self.word_end = model["vocab"], model.get("end_of_word_suffix") or ""
        whole = Tokenizer.from_str(vocabulary)
        self.normalizer, self.splitter = whole.normalizer, whole.pre_tokenizer
        special = [t["content"] for t in rules["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def __missing__(self, word: str) -> int:
        count = len(self.special.findall(word))
        for part in self.special.split(word):
            if self.normalizer and part:
                part = self.normalizer.normalize_str(part)
            for piece, _ in self.splitter.pre_tokenize_str(part) if part else ():
                symbols = [*piece[:-1], piece[-1] + self.word_end]
                count += merged_length([s for s in symbols if s in self.known], self.ranks)
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = count
        return count


#: The last vocabulary used in this process: tasks that follow each other share its words.
_last: dict[str, WordCounter] = {}


def counter_of(vocabulary: str) -> WordCounter:
    if vocabulary not in _last:
        _last.clear()
        _last[vocabulary] = WordCounter(vocabulary)
    return _last[vocabulary]


def token_counts(docs: DataFrame, vocabulary_file: str, limit: int = 2048) -> DataFrame:
    """Columns doc_id, n_bytes, n_tokens, over_limit for every row of ``docs`` (doc_id, text).

    ``vocabulary_file`` is a byte-pair tokenizer in the JSON format of the
    ``tokenizers`` library whose splitter drops white space; its normalizer,
    splitter and special tokens apply as they do there. Null and empty texts
    have no bytes and no tokens. Repeated rows are counted each; other columns
    are ignored.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one file of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            tokens = np.array([sum(map(counter.__getitem__, WORDS.findall(t))) for t in texts], np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(tokens), pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sized.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean")
