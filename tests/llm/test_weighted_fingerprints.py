import hashlib
from collections import Counter

import numpy as np
import pytest

from tessella.llm import weighted_fingerprints
from tessella.llm.weighted_fingerprints import fingerprint_documents, fingerprints, likeness

SCHEMA = "doc_id long, text string, fingerprint string, block string"


def jaccard(a, b):
    a, b = Counter(a.lower().split()), Counter(b.lower().split())
    both = sum((a & b).values())
    return both / (sum(a.values()) + sum(b.values()) - both)


def test_equal_picks_estimate_weighted_similarity(monkeypatch):
    monkeypatch.setattr(weighted_fingerprints, "SAMPLES", 4096)
    a = "a a a a b b c d e f g h " * 3 + "x"
    for b in (a, "a a b b c d e f g h", "a b c d x y z", a + " new words here", "a " * 40, "q r s"):
        p, q = fingerprints([a, b])
        assert likeness(p, q) == pytest.approx(jaccard(a, b), abs=0.04)


def check(got, docs):
    """Every edited text, and the likenesses to within the error of the samples."""
    order = sorted((d for d in docs if d[0] is not None), key=lambda d: (d[0], d[1] is not None, d[1] or ""))
    rows = sorted((r for r in got if r.doc_id is not None), key=lambda r: r.doc_id)
    assert [r.doc_id for r in rows] == [d for d, _ in order]
    errors = []
    for r, (_, text), (_, following) in zip(rows, order, order[1:] + order[:1]):
        text, following = text or "", following or ""
        cut = len(text) // 4
        copy = text[: len(text) - cut] + following[:cut]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(copy.encode()).hexdigest())
        if text.split():
            errors += [r.near_edited - jaccard(text, copy), r.near_next - jaccard(text, following)]
    assert np.abs(errors).max() < 0.35 and abs(np.mean(errors)) < 0.02


@pytest.mark.parametrize("block_bytes", [32 << 20, 50_000])
def test_documents_of_all_blocks_meet_their_neighbours(spark, data_root, monkeypatch, block_bytes):
    monkeypatch.setattr(weighted_fingerprints, "BLOCK_BYTES", block_bytes)
    docs = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect()]
    check(fingerprint_documents(spark.createDataFrame([(*d, "", "") for d in docs], SCHEMA)).collect(), docs)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "é"), (5, "Same text here"), (9, "same TEXT here"), (9, "same TEXT here"), (12, "long " * 300_000), (2**60, " \n ")]
    got = fingerprint_documents(spark.createDataFrame([(*d, "", "") for d in [*docs, (None, "no id at all"), (None, None)]], SCHEMA)).collect()
    by = {r.doc_id: r for r in got}
    assert len(got) == 10 and by[5].fingerprint == by[9].fingerprint and by[1].fingerprint == by[2].fingerprint == by[2**60].fingerprint
    assert by[1].near_next == 1.0 and by[3].near_next == 0.0
    lone = next(r for r in got if r.doc_id is None and r.n_chars)
    assert lone.near_next is None and lone.edited_sha256 == hashlib.sha256(b"no id at ").hexdigest()
    assert [r.n_chars for r in sorted((r for r in got if r.doc_id), key=lambda r: r.doc_id)] == [len(t or "") for _, t in docs]


def test_empty_table_and_single_row(spark):
    assert fingerprint_documents(spark.createDataFrame([], SCHEMA)).collect() == []
    alone = fingerprint_documents(spark.createDataFrame([(4, "one two three four", "", "")], SCHEMA)).first()
    assert alone.near_next == 1.0 and alone.edited_sha256 == hashlib.sha256(b"one two three one ").hexdigest()
