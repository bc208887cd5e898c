import random

from tessella.llm.toxicity import toxicity


def test_held_out_documents_are_told_apart(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = toxicity(spark.read.parquet(f"{tables}/documents.parquet"), labels).where("held_out").join(labels, "doc_id").collect()
    hit = sum(r.predicted == r.toxic for r in rows)
    found = sum(r.predicted for r in rows if r.toxic)
    assert hit > 0.97 * len(rows) and found > 0.85 * sum(r.toxic for r in rows)


def test_new_insults_are_learned_and_odd_rows_scored(spark):
    """The insults are made up for the test."""
    rnd = random.Random(9)
    words = [f"{a}{b}" for a in ("lin", "mor", "sta", "pel", "gru") for b in ("da", "ke", "so", "ti")]
    rows, labels = [(None, "x"), (900, None), (900, ""), (901, "zorblatest")], []
    for i in range(500):
        toxic = i % 5 == 0
        text = rnd.choices(words, k=rnd.randrange(5, 60)) + ([f"zorbla{rnd.choice(words)}"] if toxic else [])
        rnd.shuffle(text)
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    frame = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, score double")
    got = toxicity(frame, spark.createDataFrame([*labels, (3, None), (None, 1)], "doc_id long, toxic int")).collect()
    assert len(got) == len(rows)
    want = dict(labels) | {900: 0, 901: 1, None: 0}
    assert all(r.predicted == want[r.doc_id] and 0 <= r.score <= 1 for r in got)


def test_insults_too_rare_for_the_sample_are_learned(spark):
    """More insults than the sample has toxic texts, each in few documents. They are made up for the test."""
    rnd = random.Random(4)
    words = [f"{a}{b}" for a in ("lin", "mor", "sta", "pel", "gru") for b in ("da", "ke", "so", "ti")]
    insults = [f"z{a}{b}{c}q" for a in "aeiouy" for b in "bcdfghklmnprstvw" for c in "aeiouy"][::2]
    rows = [(i, " ".join([*rnd.choices(words, k=12), *([insults[i // 10 % len(insults)]] if i % 10 == 0 else [])]), int(i % 10 == 0)) for i in range(30_000)]
    labels = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    new = [(100_000 + i, f"linda {w} morso") for i, w in enumerate(insults)] + [(200_000, "linda morso")]
    got = toxicity(labels.select("doc_id", "text").union(spark.createDataFrame(new, "doc_id long, text string")), labels.select("doc_id", "toxic"), sample_rows=1000)
    found = {r.doc_id: r.predicted for r in got.where("doc_id >= 100000").collect()}
    assert found.pop(200_000) == 0 and sum(found.values()) == len(insults)


def test_empty_tables(spark):
    empty, none = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity(empty, none).count() == 0
    assert [r.score for r in toxicity(spark.createDataFrame([(1, "idiot")], "doc_id long, text string"), none).collect()] == [0.0]
