import random
import re

import xxhash

from tessella.llm.simhash import near_duplicates


def plain_fingerprint(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    grams = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, bits):
    left, out = set(prints), {}
    while left:
        todo = [left.pop()]
        group = list(todo)
        while todo:
            x = todo.pop()
            near = {y for y in left if (prints[x] ^ prints[y]).bit_count() <= bits}
            left -= near
            todo += near
            group += near
        out |= dict.fromkeys(group, min(group))
    return out


def test_groups_equal_brute_force(spark):
    rnd = random.Random(5)
    vocabulary = [f"w{i}é" if i % 9 == 0 else f"W{i}" for i in range(400)]
    base = [rnd.choice(vocabulary) for _ in range(300)]
    texts = [None, "", " \t\n", "one", "One", "two words", "  a b \x0bc d e "]
    for i in range(60):  # a chain of small edits: a dense group of near copies
        base[rnd.randrange(300)] = rnd.choice(vocabulary)
        texts += [" ".join(base)] * (1 + (i % 20 == 0))
    texts += [" ".join(rnd.choices(vocabulary, k=rnd.randrange(1, 60))) for _ in range(150)]
    rows = [(i, t, 7) for i, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint int"), 4, 4).collect()
    prints = {i: plain_fingerprint(t, 4) for i, t, _ in rows}
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in got} == plain_components(prints, 4)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_rows_and_null_ids(spark):
    rows = [(3, "a b c d e"), (3, "a b c d e"), (None, "a b c d e"), (5, "A b c d e")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 3), (3, 3), (3, 3), (5, 3)]
