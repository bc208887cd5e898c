"""How far the sources of each language differ in their words.

Every source of a language has a share for every term of the language. The
divergence of one source from another sums the squared difference of their
shares, relative to the other's share, over all terms. All pairs of sources
times all terms form a cube. It is cut into cells of one block of sources,
another block of sources and one block of terms. A cell gets copies of the two
slices it needs and adds up its terms for each of its pairs of sources; the
cells' results are then summed along the term axis.

All arithmetic is on whole numbers: a share is in billionths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessella.llm.text import stored

#: A to Z lower-cased, everything else in ASCII to white space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
#: Sources and terms along the sides of a cell, on average.
SOURCES_IN_CELL, TERMS_IN_CELL = 32, 20_000
#: Bytes of text whose terms a task counts at once.
COUNTS_AT_ONCE = 32 << 20


def letters_only(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The batch with its texts lower-cased and all that is no part of a term turned to spaces."""
    text = batch["text"]
    valid, offsets, data = text.buffers()
    data = pa.py_buffer(data.to_pybytes().translate(LETTERS) if data else b"")
    return batch.set_column(batch.schema.get_field_index("text"), "text", pa.Array.from_buffers(text.type, len(text), [valid, offsets, data], offset=text.offset))


def count_block(block: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Counts of the terms in some documents, as ``count_terms`` returns them.

    Documents are put in order of lang and source, so that one sort of all
    (term, document) numbers brings the occurrences of each count together.
    """
    docs = pa.Table.from_batches(block).sort_by([("lang", "ascending"), ("source", "ascending")]).combine_chunks()
    lang, source, text = (docs[c].chunk(0) for c in ("lang", "source", "text"))
    words = pc.ascii_split_whitespace(text)
    terms = pc.list_flatten(words).dictionary_encode()
    found = np.sort(terms.indices.to_numpy().astype(np.int64) * len(docs) + pc.list_parent_indices(words).to_numpy())
    term, doc = np.divmod(found, len(docs))
    sources = source.dictionary_encode()
    group = lang.dictionary_encode().indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    first = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(group[doc], prepend=-1))
    n = np.diff(first, append=len(found))
    with_term = np.add.reduceat(np.diff(found, prepend=-1) > 0, first, dtype=np.int64)
    columns = [lang.take(pa.array(doc[first])), source.take(pa.array(doc[first])), terms.dictionary.take(pa.array(term[first])), pa.array(n), pa.array(with_term)]
    counts = pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
    return counts.filter(pc.not_equal(counts["term"], ""))


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each term and documents ``docs`` that have it, by lang and source: one row or more for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for batch in map(letters_only, batches):
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64)
            start = 0
            while start < len(ends):
                before = ends[start - 1] if start else 0
                stop = min(int(np.searchsorted(ends, before + COUNTS_AT_ONCE - size)) + 1, len(ends))
                block.append(batch.slice(start, stop - start))
                size += int(ends[stop - 1] - before)
                start = stop
                if size >= COUNTS_AT_ONCE:
                    yield count_block(block)
                    block, size = [], 0
        if block:
            yield count_block(block)

    return docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's share in billionths, at least 1, with one added to each term's count."""
    exact = F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 1).cast("decimal(19,0)")
    return 1 + F.call_function("div", exact, (total + terms).cast("decimal(19,0)"))


def each(blocks: int) -> Column:
    """One copy of the row for every block."""
    return F.explode(F.expr(f"sequence(0L, {blocks - 1}L)"))


def apart(p: np.ndarray | int, q: np.ndarray | int) -> np.ndarray | int:
    return (p - q) * (p - q) // q


def compare_cell(key: tuple[pa.Scalar, ...], cell: pa.Table) -> pa.Table:
    """Sums over the cell's terms for each ordered pair of its sources, one of either block.

    Rows without a term name the sources, with their share of terms they don't have.
    """
    lang, first, second, _ = (k.as_py() for k in key)
    heads = cell.filter(pc.is_null(cell["term"]))
    rows = cell.filter(pc.is_valid(cell["term"]))
    names, absent, blocks = heads["source"].to_pylist(), heads["share"].to_numpy(), heads["block"].to_numpy()
    column = rows["term"].combine_chunks().dictionary_encode()
    row = pc.index_in(rows["source"], heads["source"].combine_chunks()).to_numpy()
    shares = np.repeat(absent[:, None], len(column.dictionary), axis=1)
    shares[row, column.indices.to_numpy()] = rows["share"].to_numpy()
    out = []
    for i, name in enumerate(names):
        others = np.flatnonzero(blocks == (second if blocks[i] == first else first))
        others = others[others != i]
        sums = apart(shares[i], shares[others]).sum(axis=1)
        out += [(lang, name, names[j], s, shares.shape[1], r) for j, s, r in zip(others.tolist(), sums.tolist(), apart(absent[i], absent[others]).tolist(), strict=True)]
    types = [pa.string()] * 3 + [pa.int64()] * 3
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [[]] * 6, types, strict=True)], ["lang", "source", "item", "sum", "terms", "absent"])


def pair_divergences(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """The divergence of each source from each other source of its lang: lang, source, item, value.

    ``shares`` has the terms that a source has, ``groups`` all sources (lang, source, terms of the lang, absent share).
    """
    most, terms = groups.groupBy("lang").agg(F.count("*").alias("n"), F.max("terms").alias("terms")).agg(F.max("n"), F.max("terms")).first()
    source_blocks, term_blocks = (most or 0) // SOURCES_IN_CELL + 1, (terms or 0) // TERMS_IN_CELL + 1
    slices = shares.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), F.lit(term_blocks)).alias("part"))
    heads = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), F.col("absent").alias("share"), each(term_blocks).alias("part"))
    copies = slices.unionByName(heads).withColumn("block", F.pmod(F.xxhash64("source"), F.lit(source_blocks))).withColumn("other", each(source_blocks))
    cells = copies.withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other")).drop("other")
    sums = cells.groupBy("lang", "first", "second", "part").applyInArrow(compare_cell, "lang string, source string, item string, sum long, terms long, absent long")
    whole = sums.groupBy("lang", "source", "item").agg(F.sum("sum").alias("sum"), F.sum("terms").alias("met"), F.max("absent").alias("rest"))
    return whole.join(groups.select("lang", "source", "terms"), ["lang", "source"]).select("lang", "source", "item", (F.col("sum") + (F.col("terms") - F.col("met")) * F.col("rest")).alias("value"))


def source_divergence(docs: DataFrame, fewest_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Divergence between the sources of each lang, and the terms that set each source apart.

    Takes documents (text, lang, source), null as empty. Terms are runs of
    letters and non-ASCII characters, A to Z lower-cased; those in fewer than
    ``fewest_docs`` documents of a lang are left out. Returns lang, source,
    part, item, value, rank. Part ``pair`` has every other source of the lang,
    part ``term`` the ``top_terms`` terms more frequent here than in the whole
    lang, both ranked by falling value, equal ones by item. A source without
    terms has pairs, but no terms; one alone in its lang has no pairs. Repeated
    rows count each; other columns are ignored.
    """
    docs = docs.select("text", *(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")))
    by_term = Window.partitionBy("lang", "term")
    counts = count_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = counts.withColumn("lang_n", F.sum("n").over(by_term)).withColumn("lang_docs", F.sum("docs").over(by_term)).withColumn("place", F.row_number().over(by_term.orderBy("source")))
    kept = stored(counts.where(F.col("lang_docs") >= fewest_docs).select("lang", "source", "term", "n", "lang_n", (F.col("place") == 1).cast("long").alias("first")), "source_terms")

    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.sum("first").alias("terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = {"total": 0, "terms": 0, "lang_total": 0}
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(zero)
    groups = stored(groups.withColumn("absent", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)), "sources")
    shares = kept.join(groups, ["lang", "source"]).withColumn("share", share(F.col("n"), F.col("total"), F.col("terms"))).withColumn("lang_share", share(F.col("lang_n"), F.col("lang_total"), F.col("terms")))

    def ranks(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    p, q = F.col("share"), F.col("lang_share")
    terms = shares.where(p > q).select("lang", "source", F.col("term").alias("item"), F.call_function("div", (p - q) * (p - q), q).alias("value"))
    return ranks(pair_divergences(shares, groups), "pair").unionByName(ranks(terms, "term").where(F.col("rank") <= top_terms))
