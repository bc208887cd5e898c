import numpy as np

from tessella.llm import embeddings
from tessella.llm.embeddings import near_duplicates

SCHEMA = "vec_id long, embedding array<float>, n_links string"


def plain(vectors):
    ids = sorted(vectors)
    m = np.array([vectors[i] for i in ids], np.float64)
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    near = m @ m.T >= 0.9
    root = {}
    for i in range(len(ids)):
        todo = [i] if i not in root else []
        while todo:
            j = todo.pop()
            if j not in root:
                root[j] = ids[i]
                todo += np.flatnonzero(near[j]).tolist()
    return {ids[i]: (int(near[i].sum()) - 1, root[i]) for i in range(len(ids))}


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((700, 32))
    near = np.repeat(base[:60], 5, axis=0) + rng.standard_normal((300, 32)) * 0.2
    dense = base[99] + rng.standard_normal((150, 32)) * 0.1
    rows = np.float32(np.concatenate([base, near, dense, dense[:20]]))
    vectors = {i: v.tolist() for i, v in enumerate(rows)}
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicates(spark.createDataFrame([(i, v, "") for i, v in vectors.items()], SCHEMA)).collect()}
    want = plain(vectors)
    assert got.keys() == want.keys()
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) >= 0.99 * sum(n for n, _ in want.values())
    assert np.mean([got[i] == want[i] for i in want]) > 0.95


def test_many_near_copies_are_compared_in_bounded_groups(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = np.float32(rng.standard_normal(16) + rng.standard_normal((500, 16)) * 0.02)
    compare = embeddings.compare

    def bounded(table, cosine):
        assert table.num_rows <= 300
        return compare(table, cosine)

    monkeypatch.setattr(embeddings, "BLOCK", 100, raising=False)
    monkeypatch.setattr(embeddings, "compare", bounded)
    got = near_duplicates(spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(rows)], SCHEMA)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(i, 499, 0) for i in range(500)]


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0, 0.0, 0.0]), (4, [1.0, None, 0.0, 0.0]), (5, [nan, 1.0, 0.0, 0.0]), (6, [inf, 0.0, 0.0, 0.0]), (7, [1.0, 0.0, 0.0, 0.0]), (8, [2.0, 0.0, 0.0, 0.0]), (8, [2.0, 0.0, 0.0, 0.0]), (9, [1.0, 0.0, 0.0, 0.0, 0.0])]
    got = near_duplicates(spark.createDataFrame([(*r, "") for r in rows], SCHEMA)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in got) == sorted(
        [(i, 0, i, True) for i in (1, 2, 3, 4, 5, 6, 9)] + [(7, 2, 7, True), (8, 2, 7, False), (8, 2, 7, False)])


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_and_missing_ids(spark):
    a, b, c, d = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.99, 0.1, 0.0], [0.0, 0.0, 1.0]
    rows = [(4, a), (4, b), (7, c), (None, a), (None, d)]
    got = near_duplicates(spark.createDataFrame([(*r, "") for r in rows], SCHEMA)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(4, 2, 4, True), (4, 0, 4, True), (7, 2, 4, False), (None, 2, 4, False), (None, 0, None, True)]))
