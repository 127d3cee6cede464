"""Remove byte passages that occur more than once in a corpus.

Positions are sorted by the bytes that follow them, most significant digits
first and only to the depth of the threshold; positions that stay equal start
repeated windows.  A digit is a hash of a stretch of bytes, and a position that
a digit sets apart from all others leaves the sort:

1. The smallest hash of short grams in a window's first ``SPREAD`` positions is
   its anchor.  Equal windows have their anchor at the same place, so windows are
   handled in runs that share one; a run is a hundred positions or so.
2. First digit: the bytes that all windows of an anchor have in common.  If they
   occur once, none of the run's windows is repeated.
3. If the whole stretch that a run covers occurs twice, all its windows are.
4. The few runs left between are cut into blocks of ``BLOCK`` windows and sorted by
   the same rule, and the blocks left then into single windows, the last digit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.storage import stored

#: A power of two; with the default window, 145 bytes are common to an anchor's windows.
SPREAD = 256
GRAM = 8
BLOCK = 16
#: Window starts that are worked on at a time, which bounds memory for any text.
SEGMENT = 1 << 19
POSITION_BITS = 24


@cache
def _tables(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte, and ``n`` powers of an odd base and of its inverse modulo 2**64."""
    random = np.random.default_rng(8)
    byte = random.integers(1, 1 << 63, 256, np.uint64)
    base = 0x9E3779B97F4A7C15
    powers = np.ones((2, n), np.uint64)
    for row, b in zip(powers, (base, pow(base, -1, 1 << 64))):
        row[1:] = b
        np.multiply.accumulate(row, out=row)
    return byte, *powers


class Hashes:
    """Hashes of any stretch of a byte string, from running sums."""

    def __init__(self, text: np.ndarray):
        byte, powers, self.inverse = _tables(SEGMENT + 8192)
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(byte[text] * powers[: len(text)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        h = (self.sums[stop] - self.sums[start]) * self.inverse[start]
        return (h ^ (h >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)


def _segments(text: bytes, window: int) -> Iterator[tuple[int, np.ndarray]]:
    """The text in pieces, each with the first window start that is its own; pieces overlap by a window."""
    for first in range(0, len(text) - window + 1, SEGMENT):
        yield first, np.frombuffer(text, np.uint8, min(SEGMENT + window - 1, len(text) - first), first)


def anchor_runs(text: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window start of each run, and its anchor."""
    grams = text.astype(np.uint64)
    for k in (1, 2, 4):
        grams = grams[:-k] | grams[k:] << np.uint64(8 * k)
    grams = (grams ^ grams >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    mask = np.uint64((1 << POSITION_BITS) - 1)
    least = grams & ~mask | np.arange(len(grams), dtype=np.uint64)
    k = 1
    while k < SPREAD:
        least = np.minimum(least[:-k], least[k:])
        k *= 2
    anchors = (least[: len(text) - window + 1] & mask).astype(np.int64)
    starts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    return starts, np.append(starts[1:] - 1, len(anchors) - 1), anchors[starts]


def _with_key(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` and ``text`` as bytes; rows with the first two equal are equal."""
    return documents.select("doc_id", F.unhex(F.md5("text")).alias("digest"), F.col("text").cast("binary").alias("text"))


def _runs(documents: DataFrame, window: int) -> DataFrame:
    """``doc_id``, ``digest``, ``start``, ``stop``, ``anchor``, ``common`` (first digit) and ``whole`` (hash of all its bytes)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                rows, found = [], [[np.empty(0, np.int64)] * 5]
                for row, text in enumerate(some.column("text")):
                    for first, piece in _segments(text.as_py() or b"", window):
                        low, high, anchor = anchor_runs(piece, window)
                        hashes = Hashes(piece)
                        common = hashes(anchor, anchor + window - SPREAD + 1)
                        shape = ((anchor - low) * SPREAD + anchor - high).astype(np.uint64)
                        whole = hashes(low, high + window) + shape * np.uint64(0xC2B2AE3D27D4EB4F)
                        found.append([first + low, first + high, first + anchor, common.view(np.int64), whole.view(np.int64)])
                        rows.append(np.full(len(low), row))
                index = pa.array(np.concatenate(rows) if rows else [], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [some.column(c).take(index) for c in ("doc_id", "digest")] + [pa.array(np.concatenate(c)) for c in zip(*found)],
                    names=["doc_id", "digest", "start", "stop", "anchor", "common", "whole"],
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return _with_key(documents).mapInArrow(
        read, f"doc_id {id_type}, digest binary, start long, stop long, anchor long, common long, whole long"
    )


def _sort_apart(runs: DataFrame, purpose: str) -> tuple[DataFrame, DataFrame]:
    """One pass over runs with ``common``, ``whole`` and ``weight``: those repeated as a whole, and those still open.

    Runs alone with their digit are in neither.  Where a class of equal runs
    meets different ones, one of the class stays among the open ones with a
    weight of 2, so that it counts as found elsewhere.
    """
    classes = runs.groupBy("common", "whole").agg(F.sum("weight").alias("copies"))
    digits = classes.groupBy("common").agg(F.sum("copies").alias("total"), F.min("copies").alias("fewest"))
    judged = runs.join(classes.join(digits.where("total > 1"), "common"), ["common", "whole"])
    shared = stored(judged.withColumn("run", F.monotonically_increasing_id()), purpose)
    chosen = shared.where("copies > 1 AND fewest = 1").groupBy("common", "whole").agg(F.min("run").alias("run"))
    models = shared.join(chosen.select("run"), "run", "left_semi").withColumn("weight", F.lit(2).cast("long"))
    rest = ["common", "whole", "copies", "total", "fewest"]
    repeated = shared.where("copies > 1 AND weight = 1").drop("run", "weight", *rest)
    return repeated, shared.where("copies = 1").unionByName(models).drop(*rest)


def _pieces(documents: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """``runs`` with the bytes that their windows cover in ``bytes``."""
    wanted = runs.groupBy(F.col("doc_id").alias("id"), F.col("digest").alias("of")).agg(
        F.collect_list(F.struct("run", "start", "stop", "anchor", "weight")).alias("runs")
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of"))
    size = (F.col("r.stop") - F.col("r.start") + window).cast("int")
    return (
        _with_key(documents)
        .join(wanted, same)
        .select("doc_id", "digest", "text", F.explode("runs").alias("r"))
        .select("doc_id", "digest", "r.*", F.substring("text", (F.col("r.start") + 1).cast("int"), size).alias("bytes"))
    )


def _cut(pieces: DataFrame, window: int, step: int) -> DataFrame:
    """The runs of ``pieces`` cut at multiples of ``step`` before their anchor, with both hashes.

    ``blocks`` names the blocks of a piece to take, and their weights.
    """
    names = ["piece", "start", "stop", "weight", "common", "whole"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Many short pieces are hashed as one long string.
        at_once = SEGMENT // (SPREAD + window)
        for whole_batch in batches:
            for batch in (whole_batch.slice(k, at_once) for k in range(0, whole_batch.num_rows, at_once)):
                run, start, stop, anchor = (batch.column(c).to_numpy() for c in ("run", "start", "stop", "anchor"))
                weights = np.zeros((len(run), SPREAD // BLOCK), np.int64)
                for row, blocks in enumerate(batch.column("blocks").to_pylist()):
                    for b in blocks:
                        weights[row, b["block"]] = b["weight"]
                sizes = stop - start + 1
                row = np.repeat(np.arange(len(run)), sizes)
                position = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                before = (anchor - start)[row] - position
                part = before // step
                changes = (part[1:] != part[:-1]) | (row[1:] != row[:-1])
                low = np.concatenate([[0], np.flatnonzero(changes) + 1])
                high = np.append(low[1:], len(row)) - 1
                weight = weights[row[low], before[low] // BLOCK]
                low, high, weight = low[weight > 0], high[weight > 0], weight[weight > 0]
                row = row[low]
                offset = np.cumsum(sizes + window - 1) - (sizes + window - 1)
                hashes = Hashes(np.frombuffer(b"".join(batch.column("bytes").to_pylist()), np.uint8))
                first = offset[row] + (anchor - start)[row] - part[low] * step
                common = hashes(first, first - step + 1 + window)
                shape = (before[low] * SPREAD + before[high]).astype(np.uint64)
                covered = hashes(offset[row] + position[low], offset[row] + position[high] + window)
                whole = covered + shape * np.uint64(0xC2B2AE3D27D4EB4F)
                columns = (run[row], start[row] + position[low], start[row] + position[high], weight)
                columns += (common.view(np.int64), whole.view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return pieces.mapInArrow(cut, ", ".join(f"{name} long" for name in names))


def repeated_stretches(documents: DataFrame, window: int = 400) -> DataFrame:
    """``doc_id``, ``digest``, ``start``, ``stop``: stretches of window starts whose windows all occur elsewhere."""
    one = F.lit(1).cast("long")
    repeated, left = _sort_apart(stored(_runs(documents, window), "runs").withColumn("weight", one), "shared-runs")
    every = [F.struct(F.lit(k).cast("long").alias("block"), F.col("weight")) for k in range(SPREAD // BLOCK)]
    pieces = stored(_pieces(documents, left, window).withColumn("blocks", F.array(*every)), "pieces")
    blocks, open_blocks = _sort_apart(stored(_cut(pieces, window, BLOCK), "blocks"), "shared-blocks")
    block = F.floor((F.col("anchor") - F.col("start")) / BLOCK)
    anchors = pieces.select(F.col("run").alias("piece"), "anchor")
    wanted = (
        open_blocks.join(anchors, "piece")
        .groupBy("piece")
        .agg(F.collect_list(F.struct(block.alias("block"), "weight")).alias("blocks"))
    )
    narrowed = pieces.drop("blocks").join(wanted, F.col("run") == F.col("piece")).drop("piece")
    windows, _ = _sort_apart(stored(_cut(narrowed, window, 1), "windows"), "shared-windows")
    # Neighbouring windows become one stretch before they travel on.
    in_order = F.row_number().over(Window.partitionBy("piece").orderBy("start"))
    stretches = (
        windows.withColumn("offset", F.col("start") - in_order)
        .groupBy("piece", "offset")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    )
    found = blocks.unionByName(stretches.drop("offset"))
    owners = pieces.select(F.col("run").alias("piece"), "doc_id", "digest")
    columns = ["doc_id", "digest", "start", "stop"]
    return repeated.select(*columns).unionByName(found.join(owners, "piece").select(*columns))


def without_repeats(documents: DataFrame, window: int = 400) -> DataFrame:
    """Every document without the bytes of any ``window``-byte string that also starts elsewhere.

    Overlaps and repeats inside one document count.  Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the bytes
    that stay).  NULL counts as empty.  Of rows that repeat a document, each is
    found in the other and loses all its windows.  ``window`` is 264 or more.
    """
    if window < SPREAD + GRAM:
        raise ValueError(f"a window holds at least {SPREAD + GRAM} bytes")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                text = text.as_py() or b""
                kept, at, n_spans = [], 0, 0
                end = -1
                for start, stop in sorted((s["start"], s["stop"] + window) for s in spans.as_py() or ()):
                    if start > end:
                        kept.append(text[max(end, 0) : start])
                        n_spans += 1
                    end = max(end, stop)
                kept = b"".join([*kept, text[max(end, 0) :]])
                rows.append((len(text), len(text) - len(kept), n_spans, kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
                )

    spans = (
        repeated_stretches(documents, window)
        .groupBy(F.col("doc_id").alias("id"), F.col("digest").alias("of"))
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return (
        _with_key(documents)
        .join(stored(spans, "spans"), same, "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
    )
