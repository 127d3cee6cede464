"""Audit how far the words of each source lie from those of its language.

Only terms in several documents of a language count.  They are found by refining
prefixes.  Every term begins as its first few bytes; prefixes in too few distinct
documents go, with all terms behind them, and the others grow until only whole
terms remain.  No stage counts the endless tail of rare terms in full.

A source gives every kept term a smoothed share of its words.  Two shares ``p`` and
``q`` differ by ``(p - q)**2 / q``.  Added up over all terms this compares a source with
every other one; by itself it names the terms that a source uses more than its
language does.  Shares are integers, so results are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.grouping import map_groups
from clickmart.llm.storage import stored

#: Lower-cases A-Z and turns every other ASCII character but letters into a space.
TO_TERMS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256)).lower()
#: Bytes of the first prefixes, and how many times longer those of each next stage are.
FIRST, LONGER = 4, 4
#: Bytes of text whose terms are held as Python objects at a time.
PIECE = 1 << 22
#: Distinct keys that a task counts before it hands them on.
HELD = 300_000
#: A share of 1.
WHOLE = 1_000_000_000
#: Sources and terms that a task compares at a time.
SOURCES, TERMS = 256, 4096


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """Terms of letters A-Z and any characters beyond ASCII, piece by piece."""
    text = text.translate(TO_TERMS)
    start = 0
    while start < len(text):
        stop = text.find(b" ", start + PIECE)
        stop = len(text) if stop < 0 else stop
        yield text[start:stop].split()
        start = stop


def _counts(documents: DataFrame, group: list[str], keys_of: Callable[[bytes], Iterable[bytes]]) -> DataFrame:
    """``group``, ``key``, ``n``: how often ``keys_of`` the texts gives each key, added up within tasks only."""
    names = [*group, "key", "n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[tuple, Counter[bytes]] = defaultdict(Counter)
        size = 0

        def output() -> pa.RecordBatch:
            own = list(zip(*(g for g, counts in held.items() for _ in counts))) or [()] * len(group)
            keys = chain.from_iterable(held.values())
            values = chain.from_iterable(counts.values() for counts in held.values())
            arrays = [*(pa.array(c, pa.string()) for c in own), pa.array(keys, pa.binary()), pa.array(values, pa.int64())]
            return pa.RecordBatch.from_arrays(arrays, names=names)

        for batch in batches:
            for *own, text in zip(*(batch.column(c).to_pylist() for c in [*group, "text"])):
                counts = held[tuple(own)]
                size -= len(counts)
                counts.update(keys_of(text))
                size += len(counts)
                if size > HELD:
                    yield output()
                    held.clear()
                    size = 0
        yield output()

    return documents.select(*group, "text").mapInArrow(count, ", ".join([*(f"{c} string" for c in group), "key binary, n long"]))


def frequent_terms(documents: DataFrame, least: int = 3) -> DataFrame:
    """``lang`` and ``term`` (bytes) of all terms in at least ``least`` documents of the language.

    ``documents`` holds ``lang`` and ``text`` (bytes), without NULLs.  Every row is a document.
    """
    whole, before, start, stop = [], None, 0, FIRST
    while True:

        def prefixes(text: bytes, start: int = start, stop: int = stop) -> set[bytes]:
            # A space ends a whole term, so a prefix that has one needs no more bytes.
            return {(t + b" ")[:stop] for terms in terms_of(text) for t in set(terms) if len(t) >= start}

        found = _counts(documents, ["lang"], prefixes)
        if before is not None:
            grown = (F.col("lang") == F.col("of")) & (F.substring("key", 1, start) == F.col("prefix"))
            found = found.join(before.select(F.col("lang").alias("of"), F.col("key").alias("prefix")), grown, "left_semi")
        level = stored(found.groupBy("lang", "key").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "prefixes")
        ended = F.endswith("key", F.lit(b" "))
        whole.append(level.where(ended).select("lang", F.expr("substring(key, 1, octet_length(key) - 1)").alias("term")))
        before = level.where(~ended)
        if before.isEmpty():
            break
        start, stop = stop, stop * LONGER
    terms = whole[0]
    for more in whole[1:]:
        terms = terms.union(more)
    return terms


def _share(n: Column, size: Column) -> Column:
    """The share of ``n`` words and one more among ``size``, from 1."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.lit(1).cast("long") + F.call_function("div", F.lit(WHOLE).cast("decimal(10,0)") * (wide(n) + 1), wide(size))


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _between_sources(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang_no``, ``place``, ``other``, ``value`` for every two sources of a language.

    Terms are dealt into buckets, and many sources into blocks, so that a task
    compares at most two blocks of sources in one bucket.  Every source has a row
    in each bucket, which holds its share of the terms that it lacks.
    """

    def compare(table: pa.Table) -> list[tuple]:
        column = lambda c: table.column(c).to_numpy()
        lang_no, low, high = (int(column(c)[0]) for c in ("lang_no", "low", "high"))
        places, of = np.unique(column("place"), return_inverse=True)
        terms = pc.dictionary_encode(table.column("term").combine_chunks())
        terms = terms.combine_chunks() if isinstance(terms, pa.ChunkedArray) else terms
        named = terms.is_valid().to_numpy(zero_copy_only=False)
        width = len(terms.dictionary)
        shares = column("share")
        lacking = np.empty(len(places), np.int64)
        lacking[of[~named]] = shares[~named]
        # The last column stands for any term that no source here has.
        each = np.repeat(lacking[:, None], width + 1, axis=1)
        each[of[named], terms.indices.drop_null().to_numpy()] = shares[named]
        found = []
        for a in np.flatnonzero(places // SOURCES == low):
            others = np.flatnonzero(places // SOURCES == high)
            others = others[others != a]
            square = (each[others] - each[a]) ** 2
            apart = [(a, others, square // each[others])]
            if low != high:
                apart.append((others, a, square // each[a]))
            for one, two, values in apart:
                ends = np.broadcast_arrays(places[one], places[two], values[:, :width].sum(axis=1), values[:, width])
                found += [(lang_no, *row, width) for row in zip(*(e.tolist() for e in ends))]
        return found

    buckets = F.greatest(F.ceil(F.col("terms") / TERMS), F.lit(1))
    about = groups.withColumn("buckets", buckets).select("lang", "source", "lang_no", "place", "sources", "buckets", "size")
    shares = counts.join(about, ["lang", "source"]).select(
        "lang_no", "place", "sources", F.pmod(F.xxhash64("term"), "buckets").alias("bucket"), "term",
        _share(F.col("n"), F.col("size")).alias("share"),
    )
    lacking = about.where("sources > 1").select(
        "lang_no", "place", "sources", F.explode(F.sequence(F.lit(0).cast("long"), F.col("buckets") - 1)).alias("bucket"),
        F.lit(None).cast("binary").alias("term"), _share(F.lit(0), F.greatest("size", F.lit(1))).alias("share"),
    )
    last_block = ((F.col("sources") - 1) / SOURCES).cast("long")
    own = (F.col("place") / SOURCES).cast("long")
    blocks = (
        shares.where("sources > 1")
        .union(lacking)
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last_block)))
        .select("lang_no", F.least(own, "block").alias("low"), F.greatest(own, "block").alias("high"), "bucket", "place", "term", "share")
    )
    schema = "lang_no long, place long, other long, value long, value_without long, terms long"
    found = map_groups(blocks, ["lang_no", "low", "high", "bucket"], compare, schema, [pa.int64()] * 6)
    in_all = groups.groupBy("lang_no").agg(F.max("terms").alias("in_all"))
    return (
        found.groupBy("lang_no", "place", "other")
        .agg(F.sum("value").alias("value"), F.max("value_without").alias("each"), F.sum("terms").alias("seen"))
        .join(in_all, "lang_no")
        .select("lang_no", "place", "other", (F.col("value") + F.col("each") * (F.col("in_all") - F.col("seen"))).alias("value"))
    )


def _groups(documents: DataFrame, counts: DataFrame, kept: DataFrame) -> DataFrame:
    """Every source of a language with its place among them, its words, and the language's."""
    langs = stored(documents.select("lang").distinct().select("lang", F.monotonically_increasing_id().alias("lang_no")), "langs")
    words = counts.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    in_lang = Window.partitionBy("lang")
    groups = (
        documents.select("lang", "source")
        .distinct()
        .join(words, ["lang", "source"], "left")
        .join(terms, "lang", "left")
        .join(langs, "lang")
        .fillna(0, ["words", "terms"])
        .withColumns(
            {
                "place": (F.row_number().over(in_lang.orderBy("source")) - 1).cast("long"),
                "sources": F.count("*").over(in_lang),
                "size": F.col("words") + F.col("terms"),
                "lang_size": F.sum("words").over(in_lang) + F.col("terms"),
            }
        )
    )
    return stored(groups, "groups")


def source_divergence(documents: DataFrame, least: int = 3, top: int = 200) -> DataFrame:
    """How each source of a language differs from the others, and by which terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.  Part ``pair`` ranks
    every other source of the language by its distance over all terms in at least ``least``
    of the language's documents.  Part ``term`` ranks the ``top`` terms whose share in
    the source exceeds their share in the language.  Values count billionths; equal ones rank by
    ``item``.

    NULL in ``text``, ``lang`` or ``source`` counts as empty.  Rows that repeat are documents of their
    own.  A source without terms, or a language without frequent ones, still has
    its pairs; an empty table gives no rows.
    """
    named = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    documents = documents.select(named("lang"), named("source"), named("text").cast("binary").alias("text"))
    kept = stored(frequent_terms(documents, least), "terms")
    found = _counts(documents, ["lang", "source"], lambda text: chain.from_iterable(terms_of(text)))
    # Kept terms are distinct, so they spread evenly and a hash of a task's part saves sorting the counts.
    counts = stored(
        found.withColumnRenamed("key", "term")
        .join(kept.hint("shuffle_hash"), ["lang", "term"], "left_semi")
        .groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n")),
        "term-counts",
    )
    groups = _groups(documents, counts, kept)

    names = groups.select("lang_no", F.col("place").alias("other"), F.col("source").alias("item"))
    pairs = _between_sources(counts, groups).join(groups, ["lang_no", "place"]).join(names, ["lang_no", "other"])
    in_lang = F.sum("n").over(Window.partitionBy("lang", "term"))
    shares = (
        counts.withColumn("in_lang", in_lang)
        .join(groups, ["lang", "source"])
        .select(
            "lang",
            "source",
            F.col("term").cast("string").alias("item"),
            _share(F.col("n"), F.col("size")).alias("p"),
            _share(F.col("in_lang"), F.col("lang_size")).alias("q"),
        )
    )
    terms = shares.where("p > q").withColumn("value", _divergence(F.col("p"), F.col("q")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.withColumns({"part": F.lit("pair"), "rank": rank})
        .select(columns)
        .union(terms.withColumns({"part": F.lit("term"), "rank": rank}).where(F.col("rank") <= top).select(columns))
    )
