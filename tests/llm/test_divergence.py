import re
import subprocess
import sys
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest

from tessella.llm import divergence
from tessella.llm.divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, share string"


def plain(docs):
    """The definition, written out for each pair and each term."""
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    out = []
    for lang, docs_with in held.items():
        kept = [t for t, n in docs_with.items() if n >= 3]
        groups = {s: c for (g, s), c in counts.items() if g == lang}

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 1) // (total + len(kept)) for t in kept}

        whole = shares(sum(groups.values(), Counter()))
        each = {s: shares(c) for s, c in groups.items()}
        for s, p in each.items():
            pairs = [(o, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)) for o, q in each.items() if o != s]
            terms = [(t, (p[t] - whole[t]) ** 2 // whole[t]) for t in kept if groups[s][t] and p[t] > whole[t]]
            for part, rows in (("pair", pairs), ("term", terms)):
                ranked = sorted(rows, key=lambda r: (-r[1], r[0].encode()))
                out += [(lang, s, part, *r, i) for i, r in enumerate(ranked[: 200 if part == "term" else None], 1)]
    return sorted(out)


def result(spark, docs):
    rows = spark.createDataFrame([(i, *d, "", "") for i, d in enumerate(docs)], SCHEMA)
    return sorted(map(tuple, source_divergence(rows).collect()))


@pytest.mark.parametrize(("sources", "terms", "counts"), [(32, 20_000, 500_000), (3, 500, 1_000)])
def test_result_equals_the_definition(spark, data_root, monkeypatch, sources, terms, counts):
    monkeypatch.setattr(divergence, "SOURCES_IN_CELL", sources)
    monkeypatch.setattr(divergence, "TERMS_IN_CELL", terms)
    monkeypatch.setattr(divergence, "COUNTS_AT_ONCE", counts)
    docs = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text", "lang", "source").collect()]
    assert result(spark, docs) == plain(docs)


def test_odd_rows(spark):
    docs = [("Fox fox é", "en", "a"), ("fox É é", "en", None), ("fox é x" * 40_000, "en", "b"), ("fox", "en", "b"), (None, "en", "empty"), ("12 ?", "en", "empty")]
    docs += [("one one", None, None)] * 3 + [("few", "de", "a"), ("words", "de", "b"), (None, None, "x")]
    got = result(spark, docs)
    assert got == plain(docs)
    assert ("de", "a", "pair", "b", 0, 1) in got and ("en", "empty", "pair", "a") in {r[:4] for r in got}


def test_terms_are_counted_in_blocks_of_text(spark, monkeypatch):
    """However many long documents come at once, a task counts a bounded part of them at a time."""
    monkeypatch.setattr(divergence, "COUNTS_AT_ONCE", 1_000)
    docs = spark.createDataFrame([("Fox, fox " * 30 + "é", "en", "a")] * 40 + [(None, "en", "a"), ("", "en", "b"), (" 1 ", "en", "b")], "text string, lang string, source string").coalesce(1)
    rows = [r for r in divergence.count_terms(docs).collect() if r.term == "fox"]
    assert len(rows) > 5 and max(r.docs for r in rows) <= 5
    assert sum(r.n for r in rows) == 40 * 60 and sum(r.docs for r in rows) == 40


def test_empty_table(spark):
    assert result(spark, []) == []


def test_cell_in_a_fresh_process():
    """A worker gets its cells as Arrow streams and has imported nothing but what the module itself asks for."""
    code = """
import sys
import pyarrow as pa
from tessella.llm.divergence import compare_cell
cell = pa.ipc.open_stream(sys.stdin.buffer).read_all()
print(compare_cell((cell["lang"][0], cell["block"][0], cell["block"][0], cell["block"][0]), cell)["sum"].to_pylist())
"""
    cell = pa.table({"lang": ["en"] * 3, "source": ["a", "b", "a"], "term": [None, None, "fox"], "share": [2, 2, 6], "block": [0, 0, 0]})
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(stream, cell.schema) as writer:
        writer.write_table(cell)
    run = subprocess.run([sys.executable, "-c", code], cwd=Path(divergence.__file__).parents[2], input=stream.getvalue().to_pybytes(), capture_output=True, check=True)
    assert run.stdout == b"[8, 2]\n"
