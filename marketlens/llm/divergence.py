"""How the sources of each language differ in their words, and which words set them apart.

Each source gives a word a smoothed share of its text. Two sources differ by what
the squared differences of these shares come to, relative to the other's share; a
word sets a source apart by the same measure against the whole language.

The words that set a source apart most are found without sorting all of them. A word
is beaten by another that is at least as frequent in the source, at most as frequent
in the language and earlier in the alphabet: whatever the measure, that one ranks
higher. Each task keeps the words beaten by fewer than k others, the skyband; the
skybands are merged in the same way, and only what is left gets ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.text import chunks, hashes, ranges, slices, words
from marketlens.sources.sinks import cut_lineage

#: Bytes of words made of letters and everything beyond ASCII (after lower-casing A-Z).
LETTERS = np.array([b >= 0x80 or "a" <= chr(b) <= "z" for b in range(256)])
COUNTS = "lang string, source string, term string, n bigint, docs bigint"
#: Rows, or pairs of rows, handled at once.
BLOCK = 1 << 18


def _distinct(value: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place, number of each place and size of the distinct (value, group)."""
    key = value * np.uint64(0x9E3779B97F4A7C15) + group.astype(np.uint64)
    _, first, number, size = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    return first, number, size


def term_counts(docs: DataFrame, least_docs: int = 3) -> DataFrame:
    """(lang, source, term, n, total) of the terms in at least ``least_docs`` documents of their language.

    ``n`` counts occurrences in the source, ``total`` in the language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=4 << 20):
            found = words(batch["text"], LETTERS)
            text = np.repeat(np.arange(batch.num_rows), np.diff(found.first))
            value = hashes(found)
            place, _, size = _distinct(value, text)
            named = [pc.fill_null(batch[name], "").dictionary_encode() for name in ("lang", "source")]
            group = named[0].indices.to_numpy().astype(np.int64) * len(named[1].dictionary) + named[1].indices.to_numpy()
            first, number, docs_ = _distinct(value[place], group[text[place]])
            n = np.zeros(len(first), np.int64)
            np.add.at(n, number, size)
            first = place[first]
            at = pa.array(text[first])
            yield from pa.Table.from_arrays(
                [*(column.cast(pa.string()).take(at) for column in named), slices(found.data, found.starts[first], found.ends[first]), pa.array(n), pa.array(docs_)],
                ["lang", "source", "term", "n", "docs"]).to_batches(max_chunksize=50_000)

    counts = (docs.mapInArrow(count, COUNTS).repartition("lang", "term")
              .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    term = Window.partitionBy("lang", "term")
    return (counts.withColumn("total", F.sum("n").over(term)).withColumn("docs", F.sum("docs").over(term))
            .where(F.col("docs") >= least_docs).drop("docs"))


def _share(n: str, size: str) -> Column:
    """The smoothed share of a term with ``n`` occurrences, in billionths; ``size`` counts all and one for each term."""
    return F.expr(f"1 + (1000000000BD * cast({n} + 1 AS decimal(19,0))) div {size}")


def _contrast(p: str, q: str) -> str:
    return f"({p} - {q}) * ({p} - {q}) div {q}"


def skyband(n: np.ndarray, total: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """Whether fewer than ``k`` others have at least this ``n``, at most this ``total`` and a smaller ``place``."""
    order = np.lexsort((place, total, -n))
    total, place = total[order], place[order]
    kept, result = np.empty(0, np.int64), np.zeros(len(n), bool)
    for begin in range(0, len(order), 512):
        own = np.arange(begin, min(begin + 512, len(order)))
        beaten = ((total[kept][:, None] <= total[own]) & (place[kept][:, None] < place[own])).sum(axis=0)
        inner = (total[own][:, None] <= total[own]) & (place[own][:, None] < place[own])
        own = own[beaten + np.triu(inner, 1).sum(axis=0) < k]
        kept = np.concatenate((kept, own))
    result[order[kept]] = True
    return result


def _bands(rows: DataFrame, k: int) -> DataFrame:
    """The rows (lang, source, term, n, total, ...) in the skyband of their source, for each partition."""

    def reduced(held: list) -> pa.Table:
        table = pa.Table.from_batches(held).combine_chunks()
        group, place = np.zeros(len(table), np.int64), np.zeros(len(table), np.int64)
        for name in ("lang", "source"):
            named = table[name].combine_chunks().dictionary_encode()
            group = group * len(named.dictionary) + named.indices.to_numpy()
        place[pc.sort_indices(table["term"]).to_numpy()] = np.arange(len(table))
        order = np.argsort(group, kind="stable")
        n, total = (table[name].to_numpy()[order] for name in ("n", "total"))
        begins = np.flatnonzero(np.diff(group[order], prepend=-1))
        kept = [order[a:b][skyband(n[a:b], total[a:b], place[order[a:b]], k)] for a, b in zip(begins, [*begins[1:], len(order)])]
        return table.take(pa.array(np.concatenate(kept)))

    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, left = [], 0, 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size > BLOCK + 2 * left:
                held = reduced(held).to_batches()
                size = left = sum(part.num_rows for part in held)
        if size:
            yield from reduced(held).to_batches(max_chunksize=20_000)

    return rows.mapInArrow(band, rows.schema)


def distinctive_terms(shares: DataFrame, top: int = 200) -> DataFrame:
    """The ``top`` terms that each source uses more than its language, by their contrast."""
    fitting = shares.where("p > q").select("lang", "source", "term", "n", "total", F.expr(_contrast("p", "q")).alias("value"))
    merged = _bands(_bands(fitting, top).repartition("lang", "source"), top)
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term")
    return merged.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top).select("lang", "source", F.col("term").alias("item"), "value", "rank")


def _shared_terms(shares: DataFrame) -> DataFrame:
    """For two sources with a term in common: what their contrast is more than if each had it alone, summed in each task."""

    def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        named = [table[name].combine_chunks().dictionary_encode() for name in ("lang", "term", "source")]
        lang, term, source = (column.indices.to_numpy().astype(np.int64) for column in named)
        p, none = table["p"].to_numpy(), table["p_none"].to_numpy()
        begins = np.flatnonzero((np.diff(lang, prepend=-1) != 0) | (np.diff(term, prepend=-1) != 0))
        size = np.diff(np.append(begins, len(table)))
        begin, each = np.repeat(begins, size), np.repeat(size, size)
        block = np.cumsum(each) // (4 * BLOCK)
        for a, b in zip(cuts := np.flatnonzero(np.diff(block, prepend=-1)), [*cuts[1:], len(table)]):
            one, other = np.repeat(np.arange(a, b), each[a:b]), ranges(begin[a:b], each[a:b])
            one, other = one[one != other], other[one != other]
            contrast = lambda x, y: (x - y) * (x - y) // y
            more = contrast(p[one], p[other]) - contrast(p[one], none[other]) - contrast(none[one], p[other]) + contrast(none[one], none[other])
            key = (lang[one] * len(named[2].dictionary) + source[one]) * len(named[2].dictionary) + source[other]
            _, first, number = np.unique(key, return_index=True, return_inverse=True)
            value = np.zeros(len(first), np.int64)
            np.add.at(value, number, more)
            yield pa.RecordBatch.from_arrays([table["lang"].combine_chunks().take(pa.array(one[first])), *(table["source"].combine_chunks().take(pa.array(x[first])) for x in (one, other)), pa.array(value)],
                                             ["lang", "source", "item", "value"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            if len(held) >= BLOCK:  # the last term may go on in the next batch
                last = held.slice(len(held) - 1).select(["lang", "term"]).to_pylist()[0]
                open_ = pc.and_(pc.equal(held["lang"], last["lang"]), pc.equal(held["term"], last["term"]))
                yield from pairs(held.filter(pc.invert(open_)))
                held = held.filter(open_)
        if held is not None and len(held):
            yield from pairs(held)

    together = shares.select("lang", "term", "source", "p", "p_none").repartition("lang", "term").sortWithinPartitions("lang", "term")
    return together.mapInArrow(add, "lang string, source string, item string, value bigint")


def source_contrasts(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """The contrast of each source with each other one of its language, summed over all terms.

    Most terms occur in few sources. So every term first counts as if neither source
    had it, then what differs is added: terms of one source by their number of
    occurrences, and terms of both by ``_shared_terms``.
    """
    other = sources.select("lang", F.col("source").alias("item"), F.col("p_none").alias("q_none"))
    both = sources.join(other, "lang").where("source != item")
    neither = both.select("lang", "source", "item", F.expr(f"if(terms = 0, 0, terms * ({_contrast('p_none', 'q_none')}))").alias("value"))
    alike = shares.groupBy("lang", "source", "p", "p_none").agg(F.count("*").alias("terms"))
    single = alike.join(other, "lang").where("source != item")
    mine = single.select("lang", "source", "item", F.expr(f"terms * ({_contrast('p', 'q_none')} - {_contrast('p_none', 'q_none')})").alias("value"))
    theirs = single.select("lang", F.col("item").alias("source"), F.col("source").alias("item"),
                           F.expr(f"terms * ({_contrast('q_none', 'p')} - {_contrast('q_none', 'p_none')})").alias("value"))
    summed = (neither.unionAll(mine).unionAll(theirs).unionAll(_shared_terms(shares))
              .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(ranked))


def audit_sources(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source of ``docs (text, lang, source)`` stands out.

    Rows with part ``pair`` compare it with every other source of its language, the
    most different first. Rows with part ``term`` list the ``top`` terms that it uses
    more than its language does. Terms are runs of letters, A-Z in lower case, that
    stand in at least ``least_docs`` documents of the language. Equal values are
    ranked by item.

    Null counts as an empty text, language or source. A source without terms is
    compared as well; without any terms in the language, all contrasts are 0. Repeated
    rows are documents of their own.
    """
    docs = docs.select("text", *(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")))
    counts = cut_lineage(term_counts(docs, least_docs))
    langs = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_size"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    sources = cut_lineage(
        docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
        .fillna(0, ["size", "terms", "lang_size"])
        .select("lang", "source", "terms", F.expr("greatest(1, size + terms)").alias("size"), F.expr("greatest(1, lang_size + terms)").alias("lang_size"))
        .withColumn("p_none", _share("0", "size")))
    shares = (counts.join(sources, ["lang", "source"])
              .select("lang", "source", "term", "n", "total", "p_none", _share("n", "size").alias("p"), _share("total", "lang_size").alias("q")))
    parts = (("pair", source_contrasts(shares, sources)), ("term", distinctive_terms(shares, top)))
    pair, term = (found.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, found in parts)
    return pair.unionAll(term)
