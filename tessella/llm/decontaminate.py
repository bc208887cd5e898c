"""Find documents that hold benchmark items, also with other numbers, names or units.

Words are first put into a template: numbers, runs of capitalised words and
units become typed slots, all else stays. Windows of the template from the
benchmark are then looked up in every document. Words may be put in or left
out between them: windows count together if they lie about where one copy of the item
would have them. They count only if the slots agree: what one value of the
item became must be the same everywhere, so a re-used question with new
numbers is found, and a text that merely has names and numbers in like places is not.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm.text import byte_texts

NUMBER = re.compile(rb"[$\x80-\xff]{0,3}[+-]?\d[\d.,:/]*(?:st|nd|rd|th|%)?")
UNITS = frozenset(
    b"mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometers kilometres g kg mg lb lbs oz gram grams kilograms pound pounds ounce ounces "
    b"ton tons l ml liter liters litre litres gallon gallons cup cups s sec min h hr hrs second seconds minute minutes hour hours day days week weeks month months year years "
    b"dollar dollars cent cents euro euros mph kph km/h percent degrees celsius fahrenheit".split()
)
EDGES = b".,;:!?\"'()[]{}"
#: Items sent to the tasks at once; a larger benchmark takes several passes over the documents.
ITEMS_AT_ONCE = 50_000
#: Shorter items would match anywhere.
FEWEST_WORDS = 4
#: Template names of a capitalised word, and of one whose punctuation ends the run.
NAME, LAST_NAME = 3, 0


def template(word: bytes) -> tuple[int, bytes | None]:
    """A word's name in the template, and its value if it fills a slot."""
    core = word.strip(EDGES)
    if NUMBER.fullmatch(core):
        return 1, core
    if core.lower() in UNITS:
        return 2, core.lower()
    if core[:1].isupper() and core[1:].islower():
        return NAME if word.endswith(core) else LAST_NAME, core
    return xxhash.xxh3_64_intdigest(core.lower()) | 4, None


class Templates(dict):
    """Template names by word, remembered for the words of a task."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 200_000:
            self.clear()
        self[word] = name = template(word)[0]
        return name

    def names(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The template, a run of capitalised words as one slot, and where each part starts, with the end of the text."""
        names = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        starts = np.ones(len(words), bool)
        starts[1:] = (names[:-1] != NAME) | ((names[1:] != NAME) & (names[1:] != LAST_NAME))
        names[names == LAST_NAME] = NAME
        return names[starts], np.r_[np.flatnonzero(starts), len(words)]


def window_hashes(names: np.ndarray, size: int) -> np.ndarray:
    hashes = np.zeros(max(0, len(names) - size + 1), np.uint64)
    for i in range(size):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + names[i : i + len(hashes)]
    return hashes ^ (hashes >> np.uint64(29))


class Benchmark:
    """Template windows of some items, ready to be looked up."""

    def __init__(self, items: list[tuple[int, str]], size: int):
        self.words = {i: (t or "").encode().split() for i, t in items}
        self.names, found = Templates(), defaultdict(list)
        self.size, self.spans, self.starts, self.sizes = size, {}, {}, {}
        for item, words in self.words.items():
            names, starts = self.names.names(words)
            span = min(size, len(names))  # names in a row can make an item of enough words shorter than a window
            hashes = window_hashes(names, span).tolist() if len(words) >= min(size, FEWEST_WORDS) else []
            self.sizes[item], self.spans[item], self.starts[item] = len(hashes), span, starts.tolist()
            for at, h in enumerate(hashes):
                found[h].append((item, at))
        self.places = dict(found)
        self.lengths = sorted({self.spans[i] for i, n in self.sizes.items() if n})
        self.mask = np.uint64((1 << 20) - 1)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[np.array(list(self.places), np.uint64) & self.mask] = True

    def matches(self, text: bytes, share: float) -> Iterator[tuple[int, int, int]]:
        """(item, agreeing windows, first word in the text) for the best passage of each item that has ``share`` of its windows."""
        words = text.split()
        names, starts = self.names.names(words)
        items = defaultdict(lambda: defaultdict(list))
        for span in self.lengths:
            hashes = window_hashes(names, span)
            for at in np.flatnonzero(self.seen[hashes & self.mask]).tolist():
                for item, place in self.places.get(int(hashes[at]), ()):
                    if self.spans[item] == span:
                        items[item][at - place].append(place)
        for item, aligned in items.items():
            least, slack = share * self.sizes[item], (len(self.starts[item]) - 1) // 4
            shifts, best, end, total = sorted(aligned), (0, 0), 0, 0
            for i, shift in enumerate(shifts):
                while end < len(shifts) and shifts[end] <= shift + slack:
                    total += len(aligned[shifts[end]])
                    end += 1
                if total >= least and total > best[0]:
                    best = max(best, self.agreeing(item, {s: aligned[s] for s in shifts[i:end]}, words, starts), key=lambda b: b[0])
                total -= len(aligned[shift])
            if best[0] and best[0] >= least:
                yield item, best[0], int(starts[best[1]])

    def agreeing(self, item: int, aligned: dict[int, list[int]], words: list[bytes], starts: np.ndarray) -> tuple[int, int]:
        """Number of distinct windows that agree over some alignments, by their slots or word for word, and where the first of them starts in the text."""
        span, mine, own = self.spans[item], self.starts[item], self.words[item]

        def value(kind: int, text: list[bytes], at: Sequence[int], place: int) -> bytes:
            found = b" ".join(text[at[place] : at[place + 1]]).strip(EDGES)
            return found.lower() if kind == 2 else found

        became, slots, exact = {}, {}, {}  # windows by place, with their start in the text
        for shift, places in sorted(aligned.items(), key=lambda a: -len(a[1])):
            here, done, agree = {}, 0, len(own) >= self.size <= 2 * span  # few parts tell nothing but word for word
            for place in places:
                for p in range(max(done, place), place + span):
                    kind, x = template(own[mine[p]])
                    if x is not None:
                        x, y = (kind or NAME, value(kind, own, mine, p)), value(kind, words, starts, p + shift)
                        agree &= became.get(x, y) == here.setdefault(x, y) == y
                done = place + span
            if agree:
                became |= here
                slots |= {p: p + shift for p in places}
            exact |= {p: p + shift for p in places if own[mine[p] : mine[p + span]] == words[starts[p + shift] : starts[p + shift + span]]}
        best = max(slots, exact, key=len)
        return len(best), min(best.values(), default=0)


def item_sets(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items (item_id, text) in sets of bounded size."""
    items = benchmark.where("item_id is not null and text is not null").groupBy(F.col("item_id").cast("long")).agg(F.min("text").alias("text"))
    sets = items.count() // ITEMS_AT_ONCE + 1
    for part in range(sets):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(sets)) == part).collect()]


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 8, share: float = 0.5) -> DataFrame:
    """Pairs of document and benchmark item where the document holds the item.

    Takes documents (doc_id, text) and items (item_id, text). A pair counts if
    at least ``share`` of the item's template windows of ``window`` words
    (names in a row count as one) match in one passage, which may have words
    more or less. Items shorter than a window must stand there word for word;
    those under four words, of null id or without text match nothing. Returns
    doc_id, item_id, matched (windows), item_windows and first_word, one row per
    input row and item. Null or empty texts match nothing; repeated items count
    once. Other columns are ignored. A benchmark of any length works.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, matched long, item_windows long, first_word long"
    pairs = spark.createDataFrame([], schema)
    for items in item_sets(benchmark):
        pairs = pairs.unionByName(find(spark, docs, items, window, share, schema))
    return pairs


def without_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 8, share: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns; rules as for ``contaminated``."""
    for items in item_sets(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def keep(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            known = Benchmark(shared.value, window)
            for batch in batches:
                yield batch.filter(pa.array([next(known.matches(t, share), None) is None for t in byte_texts(batch["text"])], pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def find(spark: SparkSession, docs: DataFrame, items: list[tuple[int, str]], window: int, share: float, schema: str) -> DataFrame:
    """The pairs for one set of items."""
    shared = spark.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Benchmark(shared.value, window)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), byte_texts(batch["text"]), strict=True):
                rows += [(doc_id, i, n, known.sizes[i], at) for i, n, at in known.matches(text, share)]
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "matched", "item_windows", "first_word"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
