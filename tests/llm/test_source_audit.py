"""Divergence of sources against plain counts of every term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from clickmart.llm import source_audit

SCHEMA = "doc_id long, text string, lang string, source string, item string, value int, place string"


def plain_divergence(rows: list[tuple], least: int = 3, top: int = 200) -> set[tuple]:
    groups, in_documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups[lang or "", source or ""].update(terms)
        in_documents[lang or ""].update(set(terms))
    found = set()

    def ranked(lang, source, part, values):
        order = sorted(values.items(), key=lambda v: (-v[1], v[0].encode()))
        found.update((lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(order))

    for lang, documents in in_documents.items():
        kept = [t for t, n in documents.items() if n >= least]
        own = {source: counts for (of, source), counts in groups.items() if of == lang}
        share = lambda counts: {
            t: 1 + 1_000_000_000 * (counts[t] + 1) // (sum(counts[k] for k in kept) + len(kept)) for t in kept
        }
        shares = {source: share(counts) for source, counts in own.items()}
        whole = share(sum(own.values(), Counter()))
        far = lambda p, q: (p - q) ** 2 // q
        for source, p in shares.items():
            ranked(lang, source, "pair", {s: sum(far(p[t], q[t]) for t in kept) for s, q in shares.items() if s != source})
            more = {t: far(p[t], whole[t]) for t in kept if own[source][t] and p[t] > whole[t]}
            ranked(lang, source, "term", more)
    return {row for row in found if row[2] == "pair" or row[5] <= top}


@pytest.mark.parametrize("blocks", [(256, 4096), (3, 2)])
def test_divergence_matches_plain_counts(spark, monkeypatch, blocks):
    monkeypatch.setattr(source_audit, "SOURCES", blocks[0])
    monkeypatch.setattr(source_audit, "TERMS", blocks[1])
    monkeypatch.setattr(source_audit, "HELD", 50)
    monkeypatch.setattr(source_audit, "PIECE", 40)
    draw = random.Random(1)
    # Made up: terms that begin alike, and some of exactly the lengths at which prefixes are cut.
    terms = ["".join(draw.choices("abÄ", k=draw.choice([1, 3, 4, 5, 15, 16, 17, 70]))) for _ in range(60)] + ["É", "É" * 8, "Ab"]
    rows = []
    for k in range(300):
        source = f"s{min(draw.randrange(12), draw.randrange(12))}"
        text = " ".join(draw.choices(terms, k=draw.randrange(30))) + draw.choice(["", ".1", "\n"])
        rows.append((k, text, draw.choice(["de", "fr", None]), source if k % 11 else None, "x", 1, "y"))
    rows += rows[:20]
    rows += [(900, None, "de", "none", "x", 1, "y"), (901, "", "xx", "a", "x", 1, "y"), (902, "once", "xx", "b", "x", 1, "y")]
    data = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for top in (200, 5):
        found = [tuple(r) for r in source_audit.source_divergence(data, top=top).collect()]
        expected = plain_divergence(rows, top=top)
        assert len(found) == len(expected) and set(found) == expected


def test_nothing_to_audit(spark):
    assert source_audit.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
