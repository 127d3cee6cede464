"""Exact duplicates by composable polynomial fingerprints.

A text is read as bytes without ASCII white space and cut into chunks.  Each
chunk has a polynomial hash; a chunk's hash times the base to the power of its
offset adds up to the hash of the whole text, so chunks are hashed side by side.
Texts with equal fingerprints are then compared chunk by chunk: all copies of a
chunk are equal if their smallest and their largest are.  That comparison is a
plain aggregate, so a text copied a million times is reduced before it is
shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.storage import stored

SPACE = b" \t\n\x0b\x0c\r"
#: Two primes below 2**31: products fit 62 bits, and a pair of hashes one long.
PRIMES = (2_147_483_629, 2_147_483_587)
BASES = (1_103_515_245, 1_566_083_941)
CHUNK = 1 << 16
COMPARED = 1 << 20


def _powers(base: int, prime: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    filled = 1
    while filled < n:
        step = np.uint64(pow(base, filled, prime))
        out[filled : 2 * filled] = out[: min(filled, n - filled)] * step % np.uint64(prime)
        filled *= 2
    return out


class Fingerprint:
    """Polynomial hashes of byte strings, one per prime, packed into a long."""

    def __init__(self, primes: tuple[int, int] = PRIMES, chunk: int = CHUNK):
        self.chunk = chunk
        self.parts = [(prime, base % prime, _powers(base % prime, prime, chunk)) for prime, base in zip(primes, BASES)]

    def chunk_hashes(self, text: bytes) -> list[np.ndarray]:
        """Per prime the hash of each chunk, as if it stood alone."""
        padded = np.zeros(-(-len(text) // self.chunk) * self.chunk if len(text) > self.chunk else len(text), np.uint64)
        padded[: len(text)] = np.frombuffer(text, np.uint8)
        rows = padded.reshape(-1, self.chunk) if len(text) > self.chunk else padded.reshape(1, -1)
        return [rows @ powers[: rows.shape[1]] % np.uint64(prime) for prime, _, powers in self.parts]

    def __call__(self, text: bytes) -> int:
        step = 64 * self.chunk
        totals = [0] * len(self.parts)
        for start in range(0, len(text), step):
            for k, hashes in enumerate(self.chunk_hashes(text[start : start + step])):
                prime, base, _ = self.parts[k]
                shift, width = pow(base, start, prime), pow(base, self.chunk, prime)
                for h in hashes.tolist():
                    totals[k] = (totals[k] + h * shift) % prime
                    shift = shift * width % prime
        return totals[0] << 31 | totals[1]


def fingerprints(documents: DataFrame, primes: tuple[int, int] = PRIMES) -> DataFrame:
    """``doc_id``, ``n_points``, ``n_bytes``, ``fingerprint`` and ``sha256`` (binary) per row."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fingerprint = Fingerprint(primes)
        for batch in batches:
            texts = [(t or b"").translate(None, SPACE) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("n_points"),
                    pa.array(map(len, texts), pa.int64()),
                    pa.array(map(fingerprint, texts), pa.int64()),
                    pa.array((hashlib.sha256(t).digest() for t in texts), pa.binary()),
                ],
                names=["doc_id", "n_points", "n_bytes", "fingerprint", "sha256"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select(
        "doc_id",
        F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_points"),
        F.col("text").cast("binary").alias("text"),
    ).mapInArrow(read, f"doc_id {id_type}, n_points long, n_bytes long, fingerprint long, sha256 binary")


def _chunks(documents: DataFrame, primes: tuple[int, int]) -> DataFrame:
    """``fingerprint``, ``n_bytes``, ``place``, ``chunk``: every text in pieces of a bounded size."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fingerprint = Fingerprint(primes)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = (text.as_py() or b"").translate(None, SPACE)
                h = fingerprint(text)
                rows += [(h, len(text), i, text[i : i + COMPARED]) for i in range(0, len(text), COMPARED)]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                names=["fingerprint", "n_bytes", "place", "chunk"],
            )

    return documents.select(F.col("text").cast("binary").alias("text")).mapInArrow(
        cut, "fingerprint long, n_bytes long, place long, chunk binary"
    )


def exact_duplicates(documents: DataFrame, primes: tuple[int, int] = PRIMES) -> DataFrame:
    """Groups of texts that are equal but for ASCII white space.

    Returns a row per document: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256``.  Of a group the longest original text stays, then
    the smallest ``doc_id``; rows that repeat that ``doc_id`` stay with it.  NULL
    counts as empty, and empty texts form one group.  Different texts that share
    a fingerprint are told apart by their SHA-256.
    """
    rows = stored(fingerprints(documents, primes), "fingerprints")
    key = ["fingerprint", "n_bytes"]
    mixed = (
        _chunks(documents, primes)
        .groupBy(*key, "place")
        .agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
        .where("low != high")
        .select(*key, F.lit(True).alias("mixed"))
        .distinct()
    )
    rows = rows.join(stored(mixed, "mixed"), key, "left").withColumn("apart", F.when(F.col("mixed"), F.col("sha256")))
    first = F.min(F.struct(-F.col("n_points"), F.col("doc_id").isNull(), F.col("doc_id").alias("id")))
    groups = rows.groupBy(*key, "apart").agg(first["id"].alias("keep_id"), F.count("*").alias("group_size"))
    one, group = rows.alias("one"), groups.alias("group")
    same = [F.col(f"one.{c}") == F.col(f"group.{c}") for c in key] + [F.col("one.apart").eqNullSafe(F.col("group.apart"))]
    return one.join(group, same).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )
