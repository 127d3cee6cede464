"""Text quality by the votes of the nearest labelled documents.

A document is a bag of terms: pairs of neighbouring characters, in classes that
keep letters, case, digits and punctuation apart, and words that repeat the one
before or an earlier one.  Latent semantic analysis of a bounded labelled sample
gives each document a short vector.  Every document is compared with all vectors
of the sample, and the most similar ones vote with their labels.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.rows import carried, restored, texts_of, with_row
from clickmart.llm.sampling import labelled_sample

CLASSES = 64
#: Pairs of classes, then words equal to the one before, words seen before, all words.
TERMS = CLASSES * CLASSES + 3
#: Two terms for repetition stand against thousands of pairs, so they weigh more.
EMPHASIS = np.ones(TERMS, np.float32)
EMPHASIS[-3:] = 4, 1, 0.1
#: Bytes whose pairs are counted at a time.
PIECE = 1 << 20
#: Documents in one matrix product.
BLOCK = 256


def _classes() -> np.ndarray:
    """A class per byte: each small letter and ASCII sign, capitals, digits, line ends, all beyond ASCII."""
    table = np.zeros(256, np.uint16)
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    table[ord("A") : ord("Z") + 1] = 27
    table[ord("0") : ord("9") + 1] = 28
    table[128:] = 29
    table[[10, 13]] = 30
    signs = [b for b in range(33, 127) if not chr(b).isalnum()]
    table[signs] = 31 + np.arange(len(signs))
    return table


CLASS_OF = _classes()


def term_counts(text: bytes) -> np.ndarray:
    counts = np.zeros(TERMS, np.float32)
    for start in range(0, len(text), PIECE):
        piece = text[start : start + PIECE + 1]
        classes = CLASS_OF[np.frombuffer(piece, np.uint8)]
        counts[:-3] += np.bincount(classes[:-1] * CLASSES + classes[1:], minlength=CLASSES * CLASSES)
        words = piece.split()
        counts[-3] += sum(map(bytes.__eq__, words, words[1:]))
        counts[-2] += len(words) - len(set(words))
        counts[-1] += len(words)
    return counts


class NearestVotes:
    """Latent vectors of labelled texts, and the share of votes for label 1 among the nearest."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray, dimensions: int = 48, neighbours: int = 15):
        self.neighbours = min(neighbours, len(labels))
        self.labels = labels.astype(np.float32)
        self.rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        weighed = self._weighed(counts)
        # The leading directions of the terms, from the smaller matrix of documents.
        values, vectors = np.linalg.eigh(weighed @ weighed.T)
        keep = np.argsort(values)[::-1][:dimensions]
        keep = keep[values[keep] > 1e-6]
        self.directions = weighed.T @ vectors[:, keep] / np.sqrt(values[keep])
        self.vectors = self._latent(weighed)

    def _weighed(self, counts: np.ndarray) -> np.ndarray:
        # In place: of a large sample there is room for one copy, not for one per step.
        weighed = counts / np.maximum(counts[:, -1:], 1)
        np.sqrt(weighed, out=weighed)
        weighed *= self.rarity
        weighed *= EMPHASIS
        return weighed

    def _latent(self, weighed: np.ndarray) -> np.ndarray:
        latent = weighed @ self.directions
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        similar = self._latent(self._weighed(counts)) @ self.vectors.T
        nearest = np.argpartition(-similar, self.neighbours - 1, axis=1)[:, : self.neighbours]
        weights = np.maximum(np.take_along_axis(similar, nearest, axis=1), 0) ** 8 + 1e-9
        return np.clip((weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1), 0, 1)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The term counts of each text in its place, compressed as most are 0."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            some = batch.slice(start, BLOCK)
            counts = [zlib.compress(term_counts(t.as_py() or b"").tobytes(), 1) for t in some.column("text")]
            columns = [some.column("doc_id"), some.column("quality"), pa.array(counts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "quality", "counts"])


def fit_quality(documents: DataFrame, labels: DataFrame, per_label: int = 1000) -> NearestVotes | None:
    """Latent vectors of about ``per_label`` documents of each quality; None without labels.

    ``labels`` holds ``doc_id`` and ``quality`` (0 or 1; NULL is left out) of the rows to
    learn from.  Whole texts are counted where they are; only their counts come back.
    """
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = labelled_sample(known, "quality", per_label, 2 * per_label)
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = texts.select("doc_id", F.col("quality").cast("int").alias("quality"), "text")
    schema = rows.select("doc_id", "quality", F.col("text").alias("counts")).schema
    sample = rows.mapInArrow(_counted, schema).orderBy("doc_id", "counts").limit(4 * per_label).collect()
    if not sample:
        return None
    counts = np.empty((len(sample), TERMS), np.float32)
    for place, row in enumerate(sample):
        counts[place] = np.frombuffer(zlib.decompress(row.counts), np.float32)
    return NearestVotes(counts, np.array([row.quality for row in sample]))


def score_quality(documents: DataFrame, model: NearestVotes | None, columns: dict[str, Column]) -> DataFrame:
    """``columns``, then ``score``: how likely each text has quality 1, from 0 to 1.

    The whole text counts.  NULL counts as empty; without a model every score is 1.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            all_texts, found = texts_of(batch), []
            for start in range(0, batch.num_rows, BLOCK):
                texts = all_texts.slice(start, BLOCK)
                if model is None:
                    found.append(np.ones(len(texts)))
                else:
                    found.append(model.scores(np.stack([term_counts(t.as_py() or b"") for t in texts])))
            scores = np.concatenate(found or [np.empty(0)]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores)], names=["row", "score"])

    rows = with_row(documents, columns)
    return rows.mapInArrow(score, rows.select("row", F.lit(0.0).alias("score")).schema).select("row.*", "score")


def good_documents(documents: DataFrame, model: NearestVotes | None, least: float = 0.3) -> DataFrame:
    """The documents that score ``least`` or more, with their columns."""
    scored = score_quality(documents, model, carried(documents)).where(F.col("score") >= least)
    return restored(scored, documents)
