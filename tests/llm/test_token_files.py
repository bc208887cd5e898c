import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessella.llm.token_files import EliasFano, Pieces, Shard, pack_shard, token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [7], [5, 5, 9, 1 << 40], sorted(random.Random(1).choices(range(10**6), k=3000)), list(range(1500))])
def test_bounds_round_trip(values):
    packed = EliasFano(EliasFano.pack(np.array(values, np.int64)))
    assert packed.all().tolist() == values
    assert [packed[i] for i in range(len(packed))] == values


def test_shard_gives_single_documents():
    documents = [np.arange(n, dtype="<u2").tobytes() for n in (1, 5, 0, 300)]
    shard = Shard(b"".join(pack_shard([None, -4, 9, 9], documents, 2)))
    assert shard.doc_ids == [None, -4, 9, 9]
    assert [shard[i].tolist() for i in range(4)] == [list(range(n)) for n in (1, 5, 0, 300)]


def test_pieces_give_the_ids_of_the_library():
    with open(VOCABULARY, encoding="utf-8") as f:
        pieces = Pieces(f.read())
    library = Tokenizer.from_file(VOCABULARY)
    rnd = random.Random(8)
    for _ in range(3000):
        text = "".join(rnd.choices(["a", "B", "'s", "'", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", " ", "1", "٣", "é", "!", "日", "👩", "<|endoftext|>"], [8, 4, 2, 2, 9, 3, 3, 2, 1, 1, 1, 1, 3, 1, 2, 2, 1, 1, 0.2], k=rnd.randrange(25)))
        assert np.frombuffer(pieces.encode(text), "<u2").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_files_read_back_in_order(spark, data_root):
    library = Tokenizer.from_file(VOCABULARY)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()]
    docs += [(-3, "first"), (4, "a copy"), (4, "a copy"), (10**12, "long " * 9000)]
    got = token_files(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, start int"), VOCABULARY, 2).collect()
    start, want = 0, []
    for doc_id, text in sorted(docs, key=lambda d: (d[0], d[1] or "")):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want


def test_empty_table(spark):
    assert token_files(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY, 2).count() == 0
