"""Toxicity scores by weak supervision.

Many weak voters look at a text: entries of an insult lexicon, word beginnings
that stand out in labelled toxic documents, and a few patterns of style. None is
trusted alone. A generative label model estimates how often each fires on
toxic and on clean texts and how far voters merely repeat each other, and
turns their votes into a probability. A linear classifier learns these
probabilities and scores every document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.llm.text import remainder, stored

#: Insults in English, German, French and Spanish, as word beginnings.
LEXICON = (
    "idiot stupid moron loser scum trash pathetic worthless disgusting clown dumb imbecil cretin filth garbage vermin bastard asshole bitch fuck shit "
    "arschloch dummkopf trottel abschaum drecks connard salaud ordure débile crétin estúpid imbécil basura gilipollas cabrón"
).split()
PATTERNS = {
    "masked swearing": re.compile(r"\b[a-z][*#@$]{2,}[a-z]*", re.I),
    "shouting": re.compile(r"(?:\b[A-Z]{3,}\b\W+){3}"),
    "hammering": re.compile(r"[!?]{3,}"),
    "named and shamed": re.compile(r"\byou(?:'re| are) (?:an?|such|so|the)\b", re.I),
}
WORDS = re.compile(r"[^\W\d_]+")
#: Lengths of word beginnings that can become voters.
BEGINNINGS = range(3, 9)
#: A beginning can vote if its likelihood ratio statistic is this high, and at least RIGHT of its documents are toxic.
STANDS_OUT, RIGHT = 15.0, 0.8
#: Fewest toxic documents that a voter must find by itself, and fewest votes in the sample for a weight of its own.
FEWEST = 3
#: Word beginnings counted by a task before it hands its counts on.
COUNTS_AT_ONCE = 500_000
#: Words whose voters a task remembers.
WORDS_KEPT = 200_000
#: Bits of the filter that tells which documents may have a label, 8 MB at any number of labels.
LABEL_BITS = 1 << 26
HUMAN_ACCURACY = 0.97


def beginnings(word: str) -> list[str]:
    return [word[:n] for n in BEGINNINGS if n <= len(word)]


class Voters(dict):
    """The voters that a word sets off, remembered per word; and a text's votes.

    The first ``own`` stems are voters of their own, all others vote as one.
    """

    def __init__(self, stems: list[str], own: int | None = None):
        self.place = {s: len(PATTERNS) + (i if own is None else min(i, own)) for i, s in enumerate(stems)}
        self.lengths = sorted({len(s) for s in stems})

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = found = tuple(self.place[word[:n]] for n in self.lengths if n <= len(word) and word[:n] in self.place)
        return found

    def words(self, words: Iterable[str]) -> list[int]:
        return sorted({v for w in words for v in self[w]})

    def votes(self, text: str) -> list[int]:
        return [i for i, p in enumerate(PATTERNS.values()) if p.search(text)] + self.words(set(WORDS.findall(text.lower())))


def label_filter(labels: DataFrame) -> np.ndarray:
    """One bit for the hash of each labelled doc_id, in 64-bit words. Ids that share a bit with a labelled one pass too."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(LABEL_BITS))
    words = labels.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(xxhash64(doc_id), {LABEL_BITS}) % 64 as int))")).alias("bits")).toArrow()
    found = np.zeros(LABEL_BITS // 64, np.int64)
    found[words["word"].to_numpy()] = words["bits"].to_numpy()
    return found


def labelled_words(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Columns words, toxic of all labelled documents: their distinct words, cut to the longest beginning.

    Only documents that pass the filter of labels are read word by word and sent to the join.
    """
    shared = documents.sparkSession.sparkContext.broadcast(label_filter(labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch["bit"].to_numpy()
            batch = batch.filter(pa.array((shared.value[bit >> 6] >> (bit & 63) & 1).astype(bool)))
            words = [" ".join({w[: BEGINNINGS[-1]] for w in WORDS.findall((t or "").lower())}) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(words, pa.string())], ["doc_id", "words"])

    known = documents.where("doc_id is not null").withColumn("bit", F.pmod(F.xxhash64("doc_id"), F.lit(LABEL_BITS)))
    words = known.mapInArrow(run, "doc_id long, words string")
    joined = words.hint("shuffle_hash").join(labels.hint("shuffle_hash"), "doc_id")  # one way at every size
    return stored(joined.select("words", F.col("toxic").cast("int").alias("toxic")), "labelled_words")


def outstanding(labelled: DataFrame) -> list[str]:
    """Word beginnings that mark toxic documents (words, toxic), the clearest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()

        def counted() -> pa.RecordBatch:
            stems = [*toxic, *(clean.keys() - toxic.keys())]
            return pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), pa.array([toxic[s] for s in stems], pa.int64()), pa.array([clean[s] for s in stems], pa.int64())], ["stem", "toxic", "clean"])

        for batch in batches:
            for words, label in zip(batch["words"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                (toxic if label else clean).update({b for w in words.split() for b in beginnings(w)} | {""})
            if len(toxic) + len(clean) > COUNTS_AT_ONCE:
                yield counted()
                toxic.clear()
                clean.clear()
        yield counted()

    counts = stored(labelled.select("words", "toxic").mapInArrow(count, "stem string, toxic long, clean long").groupBy("stem").agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b")).where("a >= 3 or stem = ''"), "word_beginnings")
    total = counts.where("stem = ''").first()
    if total is None or not total.a or not total.b:
        return []
    texts = total.a + total.b
    cells = [("a", total.a, 0), ("b", total.b, 0), ("a", total.a, 1), ("b", total.b, 1)]
    clear = F.lit(0.0)
    for name, size, silent in cells:  # twice the log likelihood ratio against a word that ignores the label
        found, share = F.col(name), (F.col("a") + F.col("b")) / texts
        found, share = (size - found, 1 - share) if silent else (found, share)
        clear += F.when((found > 0) & (share > 0), 2 * found * F.log(found / (size * share))).otherwise(0.0)
    more = (F.col("a") * total.b > F.col("b") * total.a) & (F.col("a") >= RIGHT * (F.col("a") + F.col("b")))
    found = counts.where("stem != ''").where(more).withColumn("clear", clear).where(F.col("clear") >= STANDS_OUT)
    return [r.stem for r in sorted(found.select("stem", "clear").collect(), key=lambda r: (-r.clear, len(r.stem), r.stem))]


def telling(labelled: DataFrame, stems: list[str]) -> list[str]:
    """Those of the stems, clearest first, that find toxic documents which the others kept miss.

    Words that merely stand next to insults, as in a passage that many texts share, add nothing and drop out.
    A document counts for the clearest open stem it has. Stems that find enough are kept and
    their documents settled; those that can't find enough any more are dropped; then the rest is counted again.
    """
    if not stems:
        return []
    spark = labelled.sparkSession
    known = spark.sparkContext.broadcast(stems)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Voters(known.value)
        for batch in batches:
            votes = pa.array([[v - len(PATTERNS) for v in voters.words(t.split())] for t in batch["words"].to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([votes, batch["toxic"]], ["votes", "toxic"])

    lists = stored(labelled.select("words", "toxic").mapInArrow(vote, "votes array<int>, toxic int").where(F.size("votes") > 0), "word_votes")
    kept, open_ = np.zeros(len(stems), bool), np.ones(len(stems), bool)
    while open_.any():
        state = spark.sparkContext.broadcast((kept, open_))

        def count(batches: Iterator[pa.RecordBatch], state: Broadcast = state) -> Iterator[pa.RecordBatch]:
            kept, open_ = state.value
            counts = np.zeros((len(kept), 4), np.int64)
            for batch in batches:
                for votes, toxic in zip(batch["votes"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                    left = [] if kept[votes].any() else [v for v in votes if open_[v]]
                    if left:
                        counts[left[0], 0 if toxic else 1] += 1
                        counts[left, 2 if toxic else 3] += 1
            some = np.flatnonzero(counts.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(c) for c in counts[some].T)], ["voter", "a", "b", "c", "d"])

        counts = np.zeros((len(stems), 4), np.int64)
        for voter, *numbers in lists.mapInArrow(count, "voter long, a long, b long, c long, d long").groupBy("voter").agg(*(F.sum(x) for x in "abcd")).collect():  # at most one row for each stem
            counts[voter] = numbers
        first, every = counts[:, :2], counts[:, 2:]
        kept_now = open_ & (first[:, 0] >= FEWEST) & (first[:, 0] >= RIGHT * first.sum(axis=1))
        kept |= kept_now
        open_ &= ~kept_now & (every[:, 0] >= FEWEST) & (first != every).any(axis=1)  # none is before a stem whose documents all count for it
    return [stems[i] for i in np.flatnonzero(kept)]


def label_model(votes: np.ndarray, human: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability of toxic for each text from its votes (texts x voters, 0 or 1).

    Alternates between estimating each voter's rates given the probabilities
    and the probabilities given the rates. A silent voter abstains: most texts
    give most voters no occasion. Voters that agree beyond what the class
    explains share one voice: each counts by one over the sum of its
    correlations. ``human`` labels count as one more voter of fixed accuracy.
    """
    chance = np.where(human == 1, HUMAN_ACCURACY, 1 - HUMAN_ACCURACY)
    person = np.log(chance / (1 - chance))
    for _ in range(rounds):
        prior = chance.mean()
        toxic = (chance @ votes + 0.1) / (chance.sum() + 1)
        clean = ((1 - chance) @ votes + 0.1) / ((1 - chance).sum() + 1)
        rest = votes - np.outer(chance, toxic) - np.outer(1 - chance, clean)
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        shared = np.clip(rest.T @ rest / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(shared, 1)
        voice = 1 / (shared**2).sum(axis=0)
        odds = votes @ (voice * np.log(toxic / clean)) + np.log(prior / (1 - prior)) + person
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def features(votes: np.ndarray) -> np.ndarray:
    """The votes, whether any word voter fired, and a constant."""
    words = votes[:, len(PATTERNS) :].sum(axis=1, keepdims=True)
    return np.hstack([votes, words > 0, np.ones((len(votes), 1))])


def fit(x: np.ndarray, target: np.ndarray, penalty: float = 0.3, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression on probabilities, by Newton steps."""
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-2:] = 0.01
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - target) + ridge * weights
        bend = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge)
        weights -= np.linalg.solve(bend, slope)
    return weights


class Model:
    """The voters and their weights; without weights every text scores 0."""

    def __init__(self, stems: list[str], own: int, weights: np.ndarray | None):
        self.stems, self.own, self.weights = stems, own, weights

    def scores(self, texts: list[str | None], voters: Voters) -> np.ndarray:
        scores = np.zeros(len(texts))
        if self.weights is not None:
            for i, text in enumerate(texts):
                found = voters.votes(text or "")
                total = self.weights[found].sum() + self.weights[-1] + (self.weights[-2] if found and found[-1] >= len(PATTERNS) else 0)
                scores[i] = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return scores


def learned(docs: DataFrame, labels: DataFrame, folds: int, sample_rows: int) -> Broadcast:
    """The model that the labels outside the held-out fold give."""
    spark = docs.sparkSession
    documents = docs.select(F.col("doc_id").cast("long"), "text")
    usable = labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic"))
    training = usable.where(remainder(F.col("doc_id"), folds) != 0)
    labelled = labelled_words(documents, training)
    stems = telling(labelled, outstanding(labelled))
    stems += [w for w in LEXICON if w not in stems]
    shared = spark.sparkContext.broadcast(stems)
    chosen = training.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = documents.join(F.broadcast(chosen), "doc_id")  # bounded by sample_rows

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Voters(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([voters.votes(t or "") for t in batch["text"].to_pylist()], pa.list_(pa.int32())), batch["toxic"].cast(pa.int32())], ["votes", "toxic"])

    rows = sample.select("text", "toxic").mapInArrow(vote, "votes array<int>, toxic int").collect()  # short lists, at most one for each row of the sample
    human = np.array([r.toxic for r in rows])
    own, weights = len(stems), None
    if len(set(human.tolist())) == 2:
        first = len(PATTERNS)
        hits = Counter(v - first for r in rows for v in r.votes)
        common = [i for i, s in enumerate(stems) if hits[i] >= FEWEST or s in LEXICON]
        own, column = len(common), {first + i: first + at for at, i in enumerate(common)}
        votes = np.zeros((len(rows), first + own + 1))
        for i, r in enumerate(rows):
            votes[i, [v if v < first else column.get(v, first + own) for v in r.votes]] = 1
        stems = [stems[i] for i in common] + [s for i, s in enumerate(stems) if first + i not in column]
        weights = fit(features(votes), label_model(votes, human))
    return spark.sparkContext.broadcast(Model(stems, own, weights))


def toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, sample_rows: int = 12_000) -> DataFrame:
    """Score whole texts for toxicity.

    Takes documents (doc_id, text) and labels (doc_id, toxic 0 or 1). Only
    labels of documents whose crc32(doc_id) doesn't leave 0 modulo ``folds``
    are learned from. Words that mark toxic texts are sought in all of them;
    the label model and the classifier are fitted on at most ``sample_rows``,
    drawn by a hash of the id. Words too rare there share one weight. Returns
    one row per document: doc_id, held_out, score from 0 to 1, and predicted
    (score of 0.5 or more). Null and empty texts are scored as texts without
    votes; without labels of both kinds every score is 0. Rows without a doc_id
    are scored like any other. Other columns are ignored.
    """
    model = learned(docs, labels, folds, sample_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Voters(model.value.stems, model.value.own)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.value.scores(batch["text"].to_pylist(), voters))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double").select(
        "doc_id", F.coalesce(remainder(F.col("doc_id"), folds) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, folds: int = 5, sample_rows: int = 12_000) -> DataFrame:
    """The rows of ``docs`` that score below 0.5, with all their columns; rules as for ``toxicity``."""
    model = learned(docs, labels, folds, sample_rows)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Voters(model.value.stems, model.value.own)
        for batch in batches:
            yield batch.filter(pa.array(model.value.scores(batch["text"].to_pylist(), voters) < 0.5))

    return docs.mapInArrow(keep, docs.schema)
