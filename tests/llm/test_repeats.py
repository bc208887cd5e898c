import random

from tessella.llm.repeats import remove_repeats


def plain(rows, n):
    words = [(d, (t or "").split()) for d, t in rows]
    first = {}
    order = lambda d: float("inf") if d is None else d
    for d, w in words:
        for i in range(len(w) - n + 1):
            k = tuple(w[i : i + n])
            first[k] = min(first.get(k, float("inf")), order(d))
    out = []
    for d, w in words:
        gone = {j for i in range(len(w) - n + 1) if first[tuple(w[i : i + n])] < order(d) for j in range(i, i + n)}
        out.append((d, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def check(spark, rows, n=13):
    got = remove_repeats(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string"), n).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(((r.doc_id, r.n_words, r.n_removed, bytes(r.kept).decode()) for r in got), key=key) == sorted(plain(rows, n), key=key)


def test_shared_passages_in_varied_text(spark):
    rnd = random.Random(2)
    passages = [" ".join(rnd.choices([f"p{i}" for i in range(300)], k=rnd.randrange(10, 60))) for _ in range(25)]
    passages += ["é " * 40, "a b " * 30, "a a b " * 20]
    rows = [(None, passages[0]), (None, passages[0]), (7, None), (8, ""), (9, " \n\t"), (10, "x " * 12), (11, "x " * 12), (12, "x " * 13), (13, "x " * 14)]
    for i in range(400):
        parts = [" ".join(rnd.choices([f"w{j}" for j in range(2000)], k=rnd.randrange(0, 40))) if rnd.random() < 0.6 else rnd.choice(passages) for _ in range(rnd.randrange(1, 6))]
        rows.append((rnd.randrange(5000), " ".join(parts)))
    rows += rows[-3:]
    check(spark, rows)


def test_few_words_make_many_runs(spark):
    rnd = random.Random(4)
    check(spark, [(i, " ".join(rnd.choices("ab", [9, 1], k=rnd.randrange(60)))) for i in range(300)])


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
