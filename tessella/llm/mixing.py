"""Mix sources to target weights by Pareto order sampling.

Each source gets a target in words. A document is first taken as many whole
times as its source's rate certainly allows; the rest of the target is filled
by order sampling: documents are ranked by the odds of a random number over
the odds of their inclusion, and those of lowest rank are taken until the
words are reached. The sample's size is thus fixed, while each document keeps
its own chance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessella.llm.text import byte_texts, stored

#: Ranks are whole numbers of RANK_STEPS * STEP_BITS bits, cut off step by step.
RANK_STEPS, STEP_BITS = 3, 16


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Columns source, source_size, target from a table with one row per source (source, source_size).

    The sources, by code point and null last, weigh ``weights`` in turn and
    divide ``share`` of all words. No target exceeds ``most`` times its
    source; what is left over goes to the others by weight. The windows hold one row per source.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    by_level = Window.orderBy("level", F.asc_nulls_last("source"))
    level = (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
        .withColumn("cap", F.lit(float(most)) * F.col("source_size"))
        .withColumn("level", F.col("cap") / F.col("weight"))
        .withColumn("capped", F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("fill", (F.lit(float(share)) * F.sum("source_size").over(everything) - F.col("capped")) / F.col("open"))
        .withColumn("fill", F.min(F.when(F.col("fill") < F.col("level"), F.struct("level", "fill"))).over(everything)["fill"])
    )
    return level.select("source", "source_size", F.least(F.col("fill") * F.col("weight"), "cap").alias("target"))


def word_sizes(docs: DataFrame) -> DataFrame:
    """Columns doc_id, source, size: the number of words of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["source"], pa.array([len(t.split()) for t in byte_texts(b["text"])], pa.int64())], ["doc_id", "source", "size"])

    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text").mapInArrow(run, "doc_id long, source string, size long")


def pareto_rank(doc_id: Column, chance: Column, seed: int) -> Column:
    """The rank as a whole number: u/(1-u) over p/(1-p), brought to [0, 1) by x/(1+x)."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 12) + 0.5) / float(1 << 52)
    odds = F.coalesce(F.try_divide(u * (1 - chance), (1 - u) * chance), F.lit(0.0))
    return (odds / (1 + odds) * float(1 << RANK_STEPS * STEP_BITS)).cast("long")


def source_limits(sized: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Columns source, source_size, target, whole, chance, limit for each source.

    A document is taken ``whole`` times, and once more if its rank is below
    ``limit``. The limit is found as in a search tree: sum the words by the
    first bits of the rank, go on in the range where the target is reached.
    No task sees more than 2^16 sums of a source at once.
    """
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = targets.withColumn("whole", F.floor(rate)).withColumn("chance", rate - F.floor(rate))
    plan = stored(plan.withColumn("rest", F.col("chance") * F.col("source_size")), "mix_targets")
    ranked = sized.where("size > 0").join(plan.where("chance > 0"), sized["source"].eqNullSafe(plan["source"])).select(
        sized["source"], "size", "rest", pareto_rank(F.col("doc_id"), F.col("chance"), seed).alias("rank"))
    prefix = F.lit(0).cast("long")
    for step in range(RANK_STEPS):
        shift = (RANK_STEPS - 1 - step) * STEP_BITS
        sums = ranked.groupBy("source", "rest", F.shiftright("rank", shift).alias("prefix")).agg(F.sum("size").alias("words"))
        before = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("prefix").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        reached = F.col("before") + F.col("words") * (0.5 if shift == 0 else 1.0) > F.col("rest")
        found = sums.withColumn("before", before).where(reached).groupBy("source").agg(F.min(F.struct("prefix", F.col("rest") - F.col("before"))).alias("f"))
        found = found.select("source", F.col("f.prefix").alias("prefix"), F.col("f.col2").alias("rest"))
        if shift:
            found = stored(found, "mix_limits")
            ranked = ranked.drop("rest").join(found, ranked["source"].eqNullSafe(found["source"]) & (F.shiftright("rank", shift) == found["prefix"])).select(ranked["source"], "size", "rank", "rest")
            above = found if step == 0 else above.alias("a").join(found.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")), "left").select("a.source", F.coalesce("b.prefix", F.shiftleft(F.col("a.prefix") + 1, STEP_BITS)).alias("prefix"))
    last = found.alias("b")
    limits = above.alias("a").join(last, F.col("a.source").eqNullSafe(F.col("b.source")), "left").select(
        F.col("a.source").alias("source"), F.coalesce("b.prefix", F.shiftleft(F.col("a.prefix") + 1, STEP_BITS)).alias("limit"))
    everything = 1 << RANK_STEPS * STEP_BITS
    return plan.join(limits, plan["source"].eqNullSafe(limits["source"]), "left").select(
        plan["source"], "source_size", "target", "whole", "chance", F.when(F.col("chance") > 0, F.coalesce("limit", F.lit(everything))).otherwise(0).alias("limit"))


def source_plan(docs: DataFrame, weights: Sequence[float], share: float, most: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes, and for each source how often its documents are taken (see ``source_limits``)."""
    sized = stored(word_sizes(docs), "mix_sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    plan = stored(source_limits(sized, targets, seed), "mix_plan")
    return sized, plan.select(*(F.col(c).alias(f"plan_{c}") for c in plan.columns))


def copies(seed: int) -> Column:
    """How often a document with its source's plan beside it is taken."""
    again = (F.col("plan_chance") > 0) & (pareto_rank(F.col("doc_id").cast("long"), F.col("plan_chance"), seed) < F.col("plan_limit"))
    return F.col("plan_whole") + F.when(again, 1).otherwise(0)


def mix(docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """Decide how often the mix takes each document.

    Takes doc_id, text, source; returns one row per input row: doc_id, source,
    size (words), source_size, target (words, of its source) and copies. See
    ``source_targets`` for the weights. No document is taken more than
    ``most`` times, rounded up, and the same input always gives the same mix.
    Null and empty texts have size 0 and are taken by the same rule. A null
    source is a source of its own; rows of equal doc_id are taken alike. Other
    columns are ignored.
    """
    sized, plan = source_plan(docs, weights, share, most, seed)
    return sized.join(plan, sized["source"].eqNullSafe(plan["plan_source"])).select(
        "doc_id", "source", "size", F.col("plan_source_size").alias("source_size"), F.col("plan_target").alias("target"), copies(seed).alias("copies"))


def mixed(docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mix`` takes it, with all their columns."""
    plan = source_plan(docs, weights, share, most, seed)[1]
    taken = docs.join(plan, docs["source"].cast("string").eqNullSafe(plan["plan_source"]))
    return taken.withColumn("plan_copy", F.explode(F.array_repeat(F.lit(1), copies(seed).cast("int")))).select(*docs.columns)
