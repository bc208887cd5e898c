import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def stages(spark, docs, tables):
    """The rows after each stage that returns documents, and the last stage's result."""
    seen = [docs]
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, tables)
        assert name == "token files" or out.columns == docs.columns
        docs = corpus_pipeline.stored(out, "test_stage")
        seen.append(docs)
    return seen


def test_stages_reject_and_keep(spark, data_root):
    """Stages on the odd tables, with rows added that have null columns or are repeated."""
    tables = f"{data_root}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    nothing = docs.limit(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema))
    docs = docs.unionByName(docs.limit(5)).unionByName(nothing).unionByName(nothing)
    seen = stages(spark, docs, tables)
    raw, clean, single, unleaked, mixed, tokens = (d.count() for d in seen)
    assert raw > clean > single > unleaked > 0.5 * raw
    assert tokens == mixed > unleaked
    assert max(Counter(r.doc_id for r in seen[2].select("doc_id").collect()).values()) == 1
    rows = seen[-1].orderBy("start").collect()
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert rows[0].start == 0 and all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:], strict=False)) and ids == sorted(ids)
    assert max(Counter(ids).values()) <= 2


def test_rows_are_rejected_whatever_their_id(spark, data_root):
    """Copies, an insult learned from the labels and a benchmark item, with repeated ids and without any. The texts are made up for the test."""
    rnd = random.Random(2)
    words = [a + b for a in ("lin", "mor", "sta", "pel", "gru", "vax") for b in ("da", "ke", "so", "ti", "um")]
    tables = f"{data_root}/sf0.001"
    item = spark.read.parquet(f"{tables}/benchmark.parquet").where("text is not null").first().text
    text = " ".join(rnd.choices(words, k=60))
    other = " ".join(rnd.choices(words, k=60))
    leak = " ".join(rnd.choices(words, k=30)) + f" {item} " + " ".join(rnd.choices(words, k=30))
    rows = [(1, text), (1, text), (2, text), (None, text), (None, other), (3, leak), (None, leak), (4, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), f"x{n}") for n, (i, t) in enumerate(rows)], "doc_id long, text string, lang string, source string, n_chars long, row_number string")
    _, clean, single, unleaked, *_ = (sorted((r.doc_id is None, r.doc_id, r.text) for r in d.collect()) if "text" in d.columns else [] for d in stages(spark, docs, tables))
    assert len(clean) == len(rows)
    assert single == sorted([(False, 1, text), (True, None, other), (False, 3, leak), (False, 4, "")])
    assert unleaked == sorted([(False, 1, text), (True, None, other), (False, 4, "")])


def test_empty_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("false")
    assert [d.count() for d in stages(spark, docs, f"{data_root}/sf0.001")] == [0] * 6
