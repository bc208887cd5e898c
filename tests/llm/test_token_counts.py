import os
import random

from tokenizers import Tokenizer

from tessella.llm.token_counts import token_counts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_equal_the_library(spark, data_root):
    rnd = random.Random(3)
    odd = [None, "", " \n", "It's  <|endoftext|>x<|startoftext|> DON'T", "ΑΣ ὈΔΥΣΣΕΎΣ İstanbul ẞ", "é ́x a b c\x1cd\x85e ​", "日本語 テスト 12345 ½ ٣٤", "a" * 30_000, "👩‍👩‍👧 🇫🇷!!!???", "\x00\x01 ﻿"]
    odd += ["".join(rnd.choices("abcs'’ éÉ\n1Z̈#<|>", k=rnd.randrange(60))) for _ in range(300)]
    docs = [r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text").collect()]
    texts = odd + docs
    got = token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), VOCABULARY).collect()
    library = Tokenizer.from_file(VOCABULARY)
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in got} == want
    assert all(r.n_bytes == len((texts[r.doc_id] or "").encode()) and r.over_limit == (r.n_tokens > 2048) for r in got)


def test_empty_table_and_clashing_columns(spark):
    assert token_counts(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0
    rows = spark.createDataFrame([(1, "a b", 5)] * 2, "doc_id long, text string, n_tokens int")
    assert [r.n_tokens for r in token_counts(rows, VOCABULARY).collect()] == [2, 2]
