import math
import re
from collections import Counter

import pytest

from tessella.llm import ranking
from tessella.llm.ranking import ranked

DOCS, ITEMS = "doc_id long, text string, rank string", "item_id long, text string, score string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, k=50):
    """Every document scored for every item."""
    words = [(i, Counter(terms(t))) for i, t in docs]
    words = [(i, c) for i, c in words if c]
    n_all, length, held = len(words), sum(sum(c.values()) for _, c in words), Counter(t for _, c in words for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in words:
            m = 100 - 50 + 50 * sum(c.values()) * n_all // length
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            if score and i is not None:
                scores.append((-score, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def result(spark, docs, items, **options):
    docs, items = spark.createDataFrame([(*d, "") for d in docs], DOCS), spark.createDataFrame([(*i, "") for i in items], ITEMS)
    return sorted(map(tuple, ranked(docs, items, **options).collect()), key=lambda r: (r[0] is None, r))


@pytest.mark.parametrize("cells", [8_000_000, 1])
def test_ranking_equals_scoring_every_document(spark, data_root, monkeypatch, cells):
    monkeypatch.setattr(ranking, "BLOCK_CELLS", cells)
    docs = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect()]
    docs += [(5000 + i, docs[i % 7][1]) for i in range(120)]  # ties beyond the last rank
    items = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet").select("item_id", "text").collect()]
    assert result(spark, docs, items) == sorted(plain(docs, items))


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(ranking, "QUERIES_AT_ONCE", 2)
    docs = [(1, None), (2, ""), (3, "?! .."), (4, "Été ÉTÉ x1"), (5, "x1 " * 200_000), (6, "red fox"), (6, "red fox"), (None, "red fox"), (7, "ab\x00cd_ef")]
    items = [(1, "ÉTÉ X1"), (2, None), (3, "fox"), (None, "CD ef"), (4, "nothing here")]
    got = result(spark, docs, items)
    assert got == sorted(plain(docs, items), key=lambda r: (r[0] is None, r))
    assert [r[:3] for r in got] == [(1, 1, 4), (1, 2, 5), (3, 1, 6), (3, 2, 6), (None, 1, 7)]


def test_empty_tables(spark):
    assert result(spark, [], [(1, "a")]) == result(spark, [(1, "a")], []) == []
