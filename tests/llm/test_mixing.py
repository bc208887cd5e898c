import random
from collections import Counter, defaultdict

import pytest

from tessella.llm.mixing import mix, mixed


def plain_targets(sizes, weights, share, most):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, capped = share * sum(sizes.values()), set()
    while True:
        free = [s for s in names if s not in capped]
        left = total - sum(most * sizes[s] for s in capped)
        target = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if target[s] > most * sizes[s]}
        if not over:
            return target | {s: most * sizes[s] for s in capped}
        capped |= over


def test_targets_and_taken_words(spark):
    rnd = random.Random(1)
    rows = [(i, " ".join(["w"] * rnd.randrange(0, 80)), rnd.choice(["a", "b", "ä", "Z", "", None, "hot", "hot", "hot", "hot"]), 3) for i in range(6000)]
    rows += [(6000, None, "a", 3), (6001, "x y", "alone", 3), (6002, None, "blank", 3)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mix(frame, (3, 1, 2)).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        longest[r.source] = max(longest[r.source], r["size"])
        assert 0 <= r.copies <= 2
    want = plain_targets(sizes, (3, 1, 2), 1.5, 2)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for s, words in taken.items():
        assert abs(words - want[s]) <= longest[s] / 2 + 1
    assert Counter(r.doc_id for r in mixed(frame, (3, 1, 2)).collect()) == Counter({r.doc_id: r.copies for r in got if r.copies})
    assert {(r.doc_id, r.copies) for r in mix(frame.repartition(7), (3, 1, 2)).collect()} == {(r.doc_id, r.copies) for r in got}


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], "doc_id long, text string, source string"), (3, 1, 2)).count() == 0
