"""Vector codes against plain k-means on integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from clickmart.llm import queries, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, integers string, code int"


def plain_codes(rows: list[tuple], parts: int = 4, entries: int = 256, rounds: int = 4):
    """Every distance on its own, with Python's integers."""
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v], label) for i, v, label in rows]
    width = len(kept[0][1]) // parts
    cut = [[tuple(v[p * width : (p + 1) * width]) for _, v, _ in kept] for p in range(parts)]
    first = sorted(range(len(kept)), key=lambda k: kept[k][0])[:entries]
    books, codes, errors = [[own[k] for k in first] for own in cut], [""] * len(kept), [0] * len(kept)
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for p, own in enumerate(cut):
        for turn in range(rounds + 1):
            near = [min((far(part, e), k) for k, e in enumerate(books[p])) for part in own]
            if turn < rounds:
                for k in {k for _, k in near}:
                    members = [part for part, (_, best) in zip(own, near) if best == k]
                    books[p][k] = tuple(sum(column) // len(members) for column in zip(*members))
        for n, (distance, k) in enumerate(near):
            codes[n] += f"{k:02x}"
            errors[n] += distance
    digits = ",".join(str(x) for book in books for e in book for x in e)
    return {i: (codes[n], errors[n]) for n, (i, _, _) in enumerate(kept)}, hashlib.sha256(digits.encode()).hexdigest()


@pytest.mark.parametrize("spread", [0.01, 1.0, 60_000.0])
def test_codes_match_plain_clustering(spark, tmp_path, spread):
    draw = random.Random(2)
    # Coarse values make ties, equal parts and long common beginnings.
    rows = [(k * 7 % 400, [round(draw.gauss(0, 1) * 8) / 8 * spread for _ in range(12)], k % 3 or None) for k in range(400)]
    rows = [(i, [max(-65_000.0, min(65_000.0, x)) for x in v], label) for i, v, label in rows]
    odd = [(-3, None, 1), (-2, [None] + [0.0] * 11, 1), (-1, [math.nan] * 12, 1), (-4, [math.inf] * 12, 1), (-5, [], 1)]
    data = [(*row, "x", 1) for row in rows + odd]
    spark.createDataFrame(data, SCHEMA).repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    expected, digest = plain_codes(rows)
    found = queries.compressed_vectors(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == expected and len(found) == len(rows)
    by_label = {label: sum(expected[i][1] for i, _, of in rows if of == label) for label in (1, 2, None)}
    labels = {i: label for i, _, label in rows}
    assert all(r.label_error == by_label[labels[r.vec_id]] and r.codebooks_sha256 == digest for r in found)


def test_repeated_rows_and_few_vectors(spark):
    data = spark.createDataFrame([(1, [1.0] * 4), (1, [1.0] * 4), (2, [3.0] * 4), (None, [3.1] * 4)], "vec_id long, embedding array<double>")
    books = vector_codes.fit_codebooks(data)
    assert books.shape == (4, 2, 1)
    found = vector_codes.encode_vectors(data, books, {"vec_id": data["vec_id"]}).collect()
    assert sorted((r.vec_id or 0, bytes(r.code)) for r in found) == [(0, b"\1" * 4), (1, b"\0" * 4), (1, b"\0" * 4), (2, b"\1" * 4)]
    near = vector_codes.decode_vectors(np.array([list(r.code) for r in found]), books)
    assert sorted(near[:, 0].tolist()) == pytest.approx([1.0, 1.0, 3.05, 3.05], abs=0.001)


def test_no_vectors(spark):
    nothing = spark.createDataFrame([], "vec_id long, embedding array<float>")
    books = vector_codes.fit_codebooks(nothing)
    assert books is None
    assert vector_codes.encode_vectors(nothing, books, {"vec_id": nothing["vec_id"]}).count() == 0
