"""Compress vectors to one byte per part with learned codebooks.

Components become integers, so every sum and distance is exact and a rerun gives
the same codes.  A vector is cut into equal parts, and each part is stored as the
place of the nearest entry of its codebook.

Codebooks learn from the distinct parts, each counted once however often it
occurs, in lexicographic order.  Such a list is a trie: parts that begin with the
same components share a path.  It is walked depth first, and the distances to all
entries, added up along the path, serve every part below.  A part that has left
all others is finished in one matrix product with its fellows.  Leaves take the
nearest entry and add their weighted components to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.storage import stored

SCALE = 1024
#: Scaled components beyond this stay at it, so that squared distances fit a long.
LARGEST = 1 << 26
#: Parts in one trie: bounds the memory for distances to all entries.
TRIE = 4096


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` and its squared distance, for distinct ``parts`` in lexicographic order.

    Equal distances go to the lower entry.
    """
    peak = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    # Floats hold these integers exactly; Python's integers take over where they would not.
    number = np.float64 if 4 * parts.shape[1] * int(peak) ** 2 < 1 << 53 else object
    rows, books = parts.astype(number), entries.astype(number)
    # The entries' squared norms over the components from each depth on.
    norms = np.cumsum((books**2)[:, ::-1], axis=1)[:, ::-1].T
    place, distance = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
    stack = [(0, len(rows), 0, np.zeros(len(books), number))] if len(rows) else []
    while stack:
        start, stop, depth, so_far = stack.pop()
        column = rows[start:stop, depth]
        cuts = np.concatenate([[0], np.flatnonzero(column[1:] != column[:-1]) + 1, [stop - start]]) + start
        sizes = np.diff(cuts)
        leaves = cuts[:-1][sizes == 1]
        if len(leaves):
            rest = rows[leaves, depth:]
            far = so_far + norms[depth] - 2 * (rest @ books[:, depth:].T)
            best = far.argmin(axis=1)
            place[leaves] = best
            distance[leaves] = far[np.arange(len(leaves)), best] + (rest**2).sum(axis=1)
        for first, size in zip(cuts[:-1][sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            stack.append((first, first + size, depth + 1, so_far + (rows[first, depth] - books[:, depth]) ** 2))
    return place, distance


def _integers(vector: Column) -> Column:
    scaled = lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(float(-LARGEST))))
    return F.transform(vector, lambda x: scaled(x).cast("int"))


def _kept(vectors: DataFrame, vector: str, parts: int) -> DataFrame:
    """Rows with a usable vector, which ``integers`` holds."""
    values = F.col(vector)
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole = (F.size(values) > 0) & (F.size(values) % parts == 0) & ~F.exists(values, bad)
    return vectors.where(values.isNotNull() & whole).withColumn("integers", _integers(values))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _first_entries(kept: DataFrame, key: str, parts: int, entries: int) -> np.ndarray | None:
    """The parts of the vectors with the smallest keys, one vector of each, by part and entry."""
    keys = kept.where(F.col(key).isNotNull()).select(key).distinct().orderBy(key).limit(entries).collect()
    if not keys:
        return None
    first = kept.where(F.col(key) <= keys[-1][0]).groupBy(key).agg(F.min("integers").alias("integers"))
    rows = [row.integers for row in first.orderBy(key).collect()]
    rows = [row for row in rows if len(row) == len(rows[0])]
    return np.array(rows, np.int64).reshape(len(rows), parts, -1).transpose(1, 0, 2)


def _distinct_parts(kept: DataFrame, parts: int, width: int) -> DataFrame:
    """``place``, ``part``, ``weight``: the distinct parts at each place, in order."""
    cut = F.array(*(F.slice("integers", k * width + 1, width) for k in range(parts)))
    return stored(
        kept.where(F.size("integers") == parts * width)
        .select(F.posexplode(cut).alias("place", "part"))
        .groupBy("place", "part")
        .agg(F.count("*").alias("weight"))
        .repartitionByRange("place", "part")
        .sortWithinPartitions("place", "part"),
        "parts",
    )


def _improved(distinct: DataFrame, books: np.ndarray) -> np.ndarray:
    """Entries moved to the mean of the parts nearest to them, rounded down; unused ones stay."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per entry the sums of its components, then its number of parts.
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            places = batch.column("place").to_numpy()
            rows = _matrix(batch.column("part"), width)
            weights = batch.column("weight").to_numpy()[:, None]
            weighted = np.hstack([rows * weights, weights])
            for place in np.unique(places).tolist():
                at = np.flatnonzero(places == place)
                for some in np.split(at, range(TRIE, len(at), TRIE)):
                    np.add.at(totals[place], nearest(rows[some], books[place])[0], weighted[some])
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals.ravel()[used])], names=["cell", "total"])

    # One row per component of an entry, however many vectors there are.
    cells = distinct.mapInArrow(add_up, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))
    totals = np.zeros(parts * entries * (width + 1), np.int64)
    for cell, total in cells.collect():
        totals[cell] = total
    totals = totals.reshape(parts, entries, width + 1)
    counts = totals[:, :, width:]
    return np.where(counts > 0, totals[:, :, :width] // np.maximum(counts, 1), books)


def fit_codebooks(
    vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", parts: int = 4, entries: int = 256, rounds: int = 4
) -> np.ndarray | None:
    """Integer codebooks by part, entry and component, learned from all vectors; None without any.

    They start as the parts of the ``entries`` vectors with the smallest ``key``
    (one vector of each key, the smallest).  Fewer keys give fewer entries.  See
    ``encode_vectors`` for the vectors that count.
    """
    kept = _kept(vectors, vector, parts)
    books = _first_entries(kept, key, parts, entries)
    if books is None:
        return None
    distinct = _distinct_parts(kept, parts, books.shape[2])
    for _ in range(rounds):
        books = _improved(distinct, books)
    return books


def encode_vectors(
    vectors: DataFrame, books: np.ndarray | None, columns: dict[str, Column], vector: str = "embedding"
) -> DataFrame:
    """``columns``, then ``code`` (a byte or two per part, big-endian) and ``error`` (squared distance) per vector.

    Rows go that have no vector, an empty one, one with NULL or non-finite
    components, or one of another length than the codebooks'.  Rows that repeat
    all stay.  Components are scaled by 1024 and rounded down; beyond 65,536 they
    count as 65,536.  Without codebooks there are no rows.
    """
    parts, entries, width = books.shape if books is not None else (1, 1, 1)
    code = np.dtype("u1" if entries <= 256 else ">u2")
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("integers"), parts * width)
            codes, errors = np.empty((len(rows), parts), code), np.zeros(len(rows), np.int64)
            for place in range(parts):
                for start in range(0, len(rows), TRIE):
                    some = slice(start, start + TRIE)
                    own = rows[some, place * width : (place + 1) * width]
                    distinct, of = np.unique(own, axis=0, return_inverse=True)
                    best, distance = nearest(distinct, shared.value[place])
                    codes[some, place] = best[of.ravel()]
                    errors[some] += distance[of.ravel()]
            packed = pa.array((row.tobytes() for row in codes), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("row"), packed, pa.array(errors)], names=["row", "code", "error"])

    kept = _kept(vectors, vector, parts).where((F.size("integers") == parts * width) & F.lit(books is not None))
    rows = kept.select(F.struct(*(c.alias(name) for name, c in columns.items())).alias("row"), "integers")
    schema = rows.select("row", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return rows.mapInArrow(encode, schema).select("row.*", "code", "error")


def decode_vectors(codes: np.ndarray, books: np.ndarray) -> np.ndarray:
    """The vectors that rows of entry numbers stand for, in the original scale."""
    return np.concatenate([book[column] for book, column in zip(books, codes.T)], axis=1) / SCALE
