"""Token-id files: the ids of many documents in one array, with compact bounds.

A shard file holds, little-endian throughout:

* 8 bytes ``TOKSHRD1``;
* six unsigned 64-bit numbers: bytes per id, ids, documents, documents without
  a doc_id, and the byte lengths of the two sequences below;
* the documents' end offsets, then their doc_ids less the smallest one, both as
  Elias-Fano sequences;
* the smallest doc_id (signed 64-bit), and the ids of all documents in turn.

An Elias-Fano sequence keeps non-decreasing numbers in about two bits each
plus the bits of their average gap, and still gives any single one directly.
"""

from __future__ import annotations

import array
import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessella.llm.text import stored
from tessella.session import new_table_path
from tessella.storage import open_store

MAGIC = b"TOKSHRD1"
#: One position of a set bit is kept for so many of them.
SELECT_STEP = 256
#: Pieces in a full set, some 150 bytes each. A process holds two sets at most, shared by its tasks.
PIECES_KEPT = 300_000
#: White space as the byte-level splitter sees it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: A word of Latin letters is a piece of its own where ASCII punctuation follows, so that it is encoded once with and without.
LETTERS, PUNCTUATION = "A-Za-zÀ-ÖØ-öø-ɏ", "!-&(-/:-@\\[-`{-~"
PIECES = re.compile(f" ?[{LETTERS}]++(?=[{SPACE}{PUNCTUATION}]|\\Z)| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


class EliasFano:
    """Non-decreasing numbers from 0 up, read from the bytes that ``pack`` makes."""

    @staticmethod
    def pack(values: np.ndarray) -> bytes:
        values = np.asarray(values, np.uint64)
        count, top = len(values), int(values[-1]) if len(values) else 0
        low = max(0, (top // max(count, 1)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(low, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
        ones = (values >> np.uint64(low)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        high[ones] = 1
        lows, highs = (np.packbits(b.ravel(), bitorder="little").tobytes() for b in (bits, high))
        samples = ones[::SELECT_STEP].astype("<u8").tobytes()
        return struct.pack("<4Q", count, low, len(lows), len(highs)) + lows + highs + samples

    def __init__(self, data: bytes):
        self.count, self.low, lows, highs = struct.unpack_from("<4Q", data)
        self.lows = np.frombuffer(data, np.uint8, lows, 32)
        self.highs = np.frombuffer(data, np.uint8, highs, 32 + lows)
        self.samples = np.frombuffer(data, "<u8", -(-self.count // SELECT_STEP), 32 + lows + highs)

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, i: int) -> int:
        """Number ``i``, read from the nearest sampled bit on."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        sample, rest = divmod(i, SELECT_STEP)
        first = int(self.samples[sample])
        end = int(self.samples[sample + 1]) + 1 if sample + 1 < len(self.samples) else 8 * len(self.highs)
        window = np.unpackbits(self.highs[first >> 3 : -(-end // 8)], bitorder="little")[first & 7 :]
        high = first + int(np.flatnonzero(window)[rest]) - i
        at = i * self.low
        low = int.from_bytes(self.lows[at >> 3 : (at + self.low + 7) >> 3].tobytes(), "little") >> (at & 7)
        return high << self.low | low & ((1 << self.low) - 1)

    def all(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.highs, bitorder="little")) - np.arange(self.count)
        bits = np.unpackbits(self.lows, count=self.count * self.low, bitorder="little").reshape(self.count, self.low)
        return (high << self.low) | bits.astype(np.int64) @ (1 << np.arange(self.low, dtype=np.int64))


class Pieces(dict):
    """The ids of a piece of text as bytes, encoded when first asked for.

    Tokens never reach across the cuts between the pieces that ``PIECES``
    finds, except round special tokens; texts with those are encoded whole.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        special = self.tokenizer.get_added_tokens_decoder().values()
        self.special = re.compile("|".join(re.escape(t.content) for t in special) or r"(?!)")
        self.before: dict[str, bytes] = {}  # the last full set: what is in use moves on from it

    def __missing__(self, piece: str) -> bytes:
        ids = self.before.get(piece) or array.array(self.code, self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        if len(self) >= PIECES_KEPT:
            self.before = dict(self)
            self.clear()
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if self.special.search(text):
            return array.array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, PIECES.findall(text)))


#: The last vocabulary used in this process: tasks that follow each other share its pieces.
_last: dict[str, Pieces] = {}


def pieces_of(vocabulary: str) -> Pieces:
    if vocabulary not in _last:
        _last.clear()
        _last[vocabulary] = Pieces(vocabulary)
    return _last[vocabulary]


def pack_shard(doc_ids: list[int | None], documents: list[bytes], id_bytes: int) -> list[bytes]:
    """The parts of one shard file; documents without a doc_id come first."""
    ends = np.cumsum([len(d) // id_bytes for d in documents], dtype=np.int64)
    named = np.array([d for d in doc_ids if d is not None], np.int64)
    least = int(named[0]) if len(named) else 0
    bounds, names = EliasFano.pack(ends), EliasFano.pack(named - least)
    head = struct.pack("<6Q", id_bytes, int(ends[-1]) if len(ends) else 0, len(documents), len(documents) - len(named), len(bounds), len(names))
    return [MAGIC, head, bounds, names, struct.pack("<q", least), *documents]


class Shard:
    """One shard file's documents, by position."""

    def __init__(self, data: bytes | memoryview):
        if bytes(data[:8]) != MAGIC:
            raise ValueError("not a token shard")
        width, self.n_ids, self.documents, unnamed, bounds, names = struct.unpack_from("<6Q", data, 8)
        at = 56 + bounds + names
        self.ends = EliasFano(data[56 : 56 + bounds])
        least = struct.unpack_from("<q", data, at)[0]
        self.doc_ids = [None] * unnamed + (EliasFano(data[56 + bounds : at]).all() + least).tolist()
        self.ids = np.frombuffer(data, f"<u{width}", self.n_ids, at + 8)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.ids[self.ends[i - 1] if i else 0 : self.ends[i]]


def write_token_files(docs: DataFrame, vocabulary_file: str, end_id: int, folder: str, shard_bytes: int = 16 << 20) -> DataFrame:
    """Encode all texts and write them in ascending doc_id order; return the list of files.

    Takes doc_id and text; null texts are empty, each document ends with
    ``end_id``, documents without a doc_id come first, and repeated doc_ids
    are written each. Other columns are ignored. A shard holds about
    ``shard_bytes`` of text. The list has shard, path, documents, n_ids and
    start (ids in all earlier shards). A repeated task writes a new file, and
    only files on the list count.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())  # one file of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, doc_ids, documents, shard = pieces_of(shared.value), [], [], None
        end = array.array(pieces.code, [end_id]).tobytes()
        for batch in batches:
            doc_ids += batch["doc_id"].to_pylist()
            documents += [pieces.encode(t or "") + end for t in batch["text"].to_pylist()]
            shard = batch["shard"][0].as_py() if batch.num_rows else shard
        if documents:
            store, path = open_store(folder)
            name = f"shard-{shard:07d}-{uuid.uuid4().hex[:8]}.tok"
            store.create_dir(path, recursive=True)
            with store.open_output_stream(f"{path}/{name}") as out:
                for part in pack_shard(doc_ids, documents, len(end)):
                    out.write(part)
            n_ids = sum(map(len, documents)) // len(end)
            yield pa.RecordBatch.from_pylist([{"shard": shard, "path": f"{folder}/{name}", "documents": len(documents), "n_ids": n_ids}])

    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(total // shard_bytes + 1, "doc_id").sortWithinPartitions("doc_id", "text")
    files = stored(ordered.withColumn("shard", F.spark_partition_id()).mapInArrow(run, "shard long, path string, documents long, n_ids long"), "token_shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """One row per document of the listed files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it; the checksum covers
    the document's ids as unsigned 32-bit little-endian numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                store, path = open_store(file["path"])
                with store.open_input_file(path) as f:
                    shard = Shard(f.read())
                ends = shard.ends.all()
                starts = np.r_[0, ends[:-1]]
                wide = shard.ids.astype("<u4")
                sums = [zlib.crc32(wide[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.doc_ids, pa.int64()), pa.array(starts + file["start"]), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(spread, "shard").select("path", "start").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(docs: DataFrame, vocabulary_file: str, end_id: int) -> DataFrame:
    """Write token files to a new folder of the shared work folder and read them back."""
    spark = docs.sparkSession
    return read_token_files(spark, write_token_files(docs, vocabulary_file, end_id, new_table_path(spark, "token_ids")))
