"""Find benchmark passages in documents by a prefix-filtered set join.

A window is a run of consecutive words of a benchmark item.  It occurs in a
document only if all of its words do, so the necessary prefix of a window, with
words ordered by rarity, is its rarest word alone.  Documents look up just those
words.  For each one found, the window's place follows from the word's position
in it; places that stick out of the document are dropped, and the others are
compared word for word.

The index of windows has a bounded size: a larger benchmark is matched in parts,
one pass over the documents each.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.rows import carried, restored, texts_of, with_row
from clickmart.llm.storage import stored

#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
TO_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Bytes of benchmark text that one pass holds in each task.
PART_BYTES = 8 << 20


def words_of(text: bytes | None) -> list[bytes]:
    """Words of ASCII letters and digits and any other characters beyond ASCII."""
    return (text or b"").translate(TO_WORDS).split()


def _word_counts(texts: DataFrame, among: frozenset[bytes] | None = None) -> DataFrame:
    """``word`` and the number of texts that hold it, for all words or those in ``among``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                words = set(words_of(text.as_py()))
                found.update(words if among is None else among.intersection(words))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "texts"]
        )

    return (
        texts.select(F.col("text").cast("binary").alias("text"))
        .mapInArrow(count, "word binary, texts long")
        .groupBy("word")
        .agg(F.sum("texts").alias("texts"))
    )


class WindowIndex:
    """Windows of benchmark items by their rarest word."""

    def __init__(self, items: list[tuple[int, list[bytes]]], counts: dict[bytes, int], width: int):
        windows: dict[tuple[bytes, ...], set[int]] = defaultdict(set)
        for item, words in items:
            size = min(width, len(words))
            for start in range(len(words) - size + 1 if size else 0):
                windows[tuple(words[start : start + size])].add(item)
        self.by_word: dict[bytes, list[tuple[int, tuple[bytes, ...], frozenset[int]]]] = defaultdict(list)
        for window, found_in in windows.items():
            place = min(range(len(window)), key=lambda k: (counts.get(window[k], 0), window[k], k))
            self.by_word[window[place]].append((place, window, frozenset(found_in)))
        self.rare = frozenset(self.by_word)

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """First word and length of every window in ``words``, and the items that they come from."""
        spans, items = [], set()
        if self.rare.isdisjoint(words):
            return spans, items
        for at, word in enumerate(words):
            for place, window, found_in in self.by_word.get(word, ()):
                start = at - place
                if 0 <= start <= len(words) - len(window) and tuple(words[start : start + len(window)]) == window:
                    spans.append((start, len(window)))
                    items |= found_in
        return spans, items


def words_hit(spans: list[dict[str, int]]) -> int:
    """Words inside any of the spans."""
    end = hit = 0
    for start, stop in sorted((s["start"], s["start"] + s["size"]) for s in spans):
        hit += max(0, stop - max(start, end))
        end = max(end, stop)
    return hit


def stored_parts(benchmark: DataFrame) -> list[DataFrame]:
    """The items in parts of about ``PART_BYTES``."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")
    items = stored(benchmark.select("item_id", F.col("text").cast("binary").alias("text"), size), "items")
    n = max(1, -(-(items.agg(F.sum("size")).first()[0] or 0) // PART_BYTES))
    return [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == part) for part in range(n)]


def contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    percent: int = 5,
    columns: dict[str, Column] | None = None,
) -> DataFrame:
    """How much of each document is benchmark text.

    A window holds ``width`` words in a row, or a whole item of fewer.  Returns
    ``columns`` (``doc_id`` unless given), then ``n_words``, ``n_hit`` (words inside any
    window), ``items`` (sorted distinct ``item_id`` as strings) and
    ``contaminated``: at least one word, and ``percent`` percent of them, are hit.
    NULL texts have no words; items without words or with a NULL text match
    nothing.  Rows that repeat are each judged alike.
    """
    state = "array<struct<start:long,size:long>>"
    matched = with_row(documents, columns or {"doc_id": F.col("doc_id")}).withColumns(
        {"spans": F.array().cast(state), "items": F.array().cast("array<string>")}
    )
    counted = matched.select("row", *(F.lit(0).cast("long").alias(c) for c in ("n_words", "n_hit")), "items").schema
    parts = stored_parts(benchmark)
    for number, part in enumerate(parts):
        items = [(row.item_id, words_of(row.text)) for row in part.collect()]
        among = frozenset(word for _, words in items for word in words)
        counts = {bytes(row.word): row.texts for row in _word_counts(documents, among).collect()}
        shared = documents.sparkSession.sparkContext.broadcast(WindowIndex(items, counts, width))
        last = number == len(parts) - 1

        def match(batches: Iterator[pa.RecordBatch], shared=shared, last=last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes, spans, items = [], batch.column("spans").to_pylist(), batch.column("items").to_pylist()
                for row, text in enumerate(texts_of(batch)):
                    words = words_of(text.as_py())
                    sizes.append(len(words))
                    more, found_in = shared.value.match(words)
                    spans[row] += [{"start": start, "size": size} for start, size in more]
                    items[row] += [str(item) for item in found_in if item is not None]
                arrays = {"spans": pa.array(spans, batch.schema.field("spans").type), "items": pa.array(items, batch.schema.field("items").type)}
                if last:
                    arrays |= {"n_words": pa.array(sizes, pa.int64()), "n_hit": pa.array(map(words_hit, spans), pa.int64())}
                names = counted.names if last else batch.schema.names
                yield pa.RecordBatch.from_arrays([arrays[c] if c in arrays else batch.column(c) for c in names], names=names)

        # A task holds the index of one part at a time, in one Python process.
        matched = (stored(matched, "matched") if number else matched).mapInArrow(match, counted if last else matched.schema)

    return matched.select(
        "row.*",
        "n_words",
        "n_hit",
        F.array_sort(F.array_distinct("items")).alias("items"),
        ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))).alias("contaminated"),
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame, width: int = 13, percent: int = 5) -> DataFrame:
    """The documents that are not contaminated, with their columns."""
    judged = contamination(documents, benchmark, width, percent, carried(documents)).where("NOT contaminated")
    return restored(judged, documents)
