"""Ranked lexical search: the highest-scoring documents for each of many queries.

A document's score is a sum over the query's terms, so every term has an
impact list: its documents by falling share of the score. The Best Position
Algorithm reads the lists of a query from the top in parallel. A document met
in one list is looked up in all others at once, which also marks its positions
there as seen. The best position of a list is the end of its unbroken run of
seen positions; what comes after it in every list bounds the score of all
documents not met yet. Once that bound is below the last score kept, no other
document can enter, not even by a tie.

Each task holds the impact lists of one block of documents at a time and keeps
the best scores of the blocks before, so the bound gets tighter as it goes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessella.llm.text import byte_texts, stored

#: Upper case to lower, everything in ASCII but letters and digits to white space.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Queries sent to the tasks at once; more of them take several passes over the documents.
QUERIES_AT_ONCE = 2_000
#: Cells of the table of terms by documents that a task holds at once.
BLOCK_CELLS = 8_000_000
#: Positions read from each list before the bound is taken again.
STEP = 64


def terms_of(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A to Z lower-cased."""
    return text.translate(FOLDED).split()


@dataclass
class Collection:
    """What scoring needs to know of all documents: how many have terms, their terms in all, and each term's weight."""

    documents: int
    length: int
    weights: np.ndarray

    def norms(self, lengths: list[int]) -> np.ndarray:
        """How much each document's length damps its counts; an average one gets 100."""
        return np.array([50 + 50 * n * self.documents // self.length for n in lengths], np.int64)


class ImpactLists:
    """The impact lists of one block of documents, with direct access by document."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_terms: int, n_docs: int):
        order = np.lexsort((docs, -impacts, terms))
        terms, self.docs, self.impacts = terms[order], docs[order], impacts[order]
        self.starts = np.searchsorted(terms, np.arange(n_terms + 1))
        self.position = np.full((n_terms, n_docs), -1, np.int32)
        self.position[terms, self.docs] = np.arange(len(terms)) - self.starts[terms]

    def search(self, query: np.ndarray, best: Best) -> None:
        """Offer ``best`` every document of the block that can be among the highest."""
        query = query[self.starts[query + 1] > self.starts[query]]
        starts, sizes = self.starts[query], self.starts[query + 1] - self.starts[query]
        row = np.r_[0, np.cumsum(sizes)]
        seen, run, met = np.zeros(row[-1], bool), np.zeros(len(query), np.int64), np.zeros(self.position.shape[1], bool)
        while True:
            open_ = run < sizes
            bound = int(self.impacts[(starts + run)[open_]].sum())
            if bound < best.least:
                return
            read = run[:, None] + np.arange(STEP)
            docs = np.unique(self.docs[(starts[:, None] + read)[read < sizes[:, None]]])
            docs = docs[~met[docs]]
            met[docs] = True
            position = self.position[query[:, None], docs]
            lists, columns = np.nonzero(position >= 0)
            place = position[lists, columns]
            seen[row[lists] + place] = True
            scores = np.zeros(len(docs), np.int64)
            np.add.at(scores, columns, self.impacts[starts[lists] + place])
            best.offer(scores, docs)
            for i in np.flatnonzero(open_).tolist():
                rest = seen[row[i] + run[i] : row[i + 1]]
                first = int(rest.argmin())
                run[i] += len(rest) if rest[first] else first


class Best:
    """The ``k`` highest scores above 0 of one query so far, equal ones by ascending doc_id."""

    def __init__(self, k: int):
        self.k, self.scores, self.doc_ids, self.names = k, np.zeros(0, np.int64), np.zeros(0, np.int64), None

    @property
    def least(self) -> int:
        """A document with a lower score can't enter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def offer(self, scores: np.ndarray, docs: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids = np.r_[self.scores, scores[good]], np.r_[self.doc_ids, self.names[docs[good]]]
            order = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.doc_ids = scores[order], ids[order]


def matched_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with terms: doc_id, length (terms in all), and which terms of the vocabulary it has how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # terms of a bounded set of queries

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), byte_texts(batch["text"]), strict=True):
                if words := terms_of(text):
                    counts = Counter(words)
                    found = [(known[w], counts[w]) for w in counts.keys() & known.keys()]
                    rows.append((doc_id, len(words), [t for t, _ in found], [n for _, n in found]))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            types = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "length", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, length long, terms array<int>, counts array<long>")


def block_lists(parts: list[pa.RecordBatch], about: Collection) -> tuple[ImpactLists, np.ndarray]:
    """The impact lists of some documents, and their doc_ids."""
    table = pa.Table.from_batches(parts)
    terms, counts = (table[c].combine_chunks() for c in ("terms", "counts"))
    sizes = np.diff(terms.offsets.to_numpy())
    terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy()
    docs = np.repeat(np.arange(table.num_rows), sizes)
    damped = 1000 * counts + 20 * about.norms(table["length"].to_pylist())[docs]
    impacts = about.weights[terms] * (1_000_000_000 * counts // damped)
    some = impacts > 0
    return ImpactLists(terms[some], docs[some], impacts[some], len(about.weights), table.num_rows), table["doc_id"].to_numpy()


def top_documents(matched: DataFrame, queries: list[np.ndarray], about: Collection, k: int) -> DataFrame:
    """The best documents that each task finds for each query: query, doc_id, score."""
    shared = matched.sparkSession.sparkContext.broadcast((queries, about))
    block = max(1024, BLOCK_CELLS // max(1, len(about.weights)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, about = shared.value
        best = [Best(k) for _ in queries]

        def search(parts: list[pa.RecordBatch]) -> None:
            lists, names = block_lists(parts, about)
            for query, found in zip(queries, best, strict=True):
                found.names = names
                lists.search(query, found)

        parts, held = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, block):
                part = batch.slice(at, block)
                if held + part.num_rows > block:
                    search(parts)
                    parts, held = [], 0
                parts.append(part)
                held += part.num_rows
        if held:
            search(parts)
        which = np.repeat(np.arange(len(best)), [len(b.scores) for b in best])
        columns = [which, *(np.concatenate([getattr(b, c) for b in best]) if best else np.zeros(0, np.int64) for c in ("doc_ids", "scores"))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return matched.where("doc_id is not null and size(terms) > 0").mapInArrow(run, "query long, doc_id long, score long")


def ranked(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` highest-scoring documents (doc_id, text) for each item (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of letters, digits and non-ASCII characters, with A to Z
    lower-cased. Frequent terms weigh less, repeats count with falling weight,
    and long documents are damped. Only scores above 0 count; equal ones rank
    by ascending doc_id. Rows of one item_id make one item, with the terms of
    all of them; null is an item_id like any other. Null and empty texts have
    no terms. Repeated documents are ranked each; those without a doc_id count
    in the statistics but aren't ranked. Other columns are ignored. Items are
    read in sets of bounded size, so any number of them works.
    """
    spark = docs.sparkSession
    result = spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    sets = items.count() // QUERIES_AT_ONCE + 1
    for part in range(sets):
        texts: dict[int | None, set[bytes]] = {}
        for item in items.where(F.pmod(F.xxhash64("item_id"), F.lit(sets)) == part).select("item_id", "text").toLocalIterator():
            texts.setdefault(item.item_id, set()).update(terms_of((item.text or "").encode()))
        result = result.unionByName(rank_set(spark, docs, texts, k, result.schema["item_id"].dataType.simpleString()))
    return result


def rank_set(spark: SparkSession, docs: DataFrame, items: dict[int | None, set[bytes]], k: int, id_type: str) -> DataFrame:
    """The ranking for one set of items, given by their terms."""
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*items.values())))}
    matched = stored(matched_terms(docs, vocabulary), "matched_terms")
    documents, length = matched.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in matched.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row a term of the set
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    queries = [np.array(sorted(vocabulary[t] for t in terms), np.int64) for terms in items.values()]
    found = top_documents(matched, queries, Collection(documents, length, weights), k)

    order = [F.desc("score"), F.asc("doc_id")]
    share = F.pmod(F.xxhash64("doc_id"), F.lit(256))  # first within shares, so that no task ranks what all tasks found for an item
    first = found.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("query", "share").orderBy(*order))).where(F.col("rank") <= k)
    last = first.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)
    names = spark.createDataFrame(list(enumerate(items)), f"query long, item_id {id_type}")
    return last.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
