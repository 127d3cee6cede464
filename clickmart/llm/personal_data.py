"""Find personal data: known formats first, then what stands in the same contexts.

1. Fixed formats (e-mail, IP address, payment card, phone) give certain entities.
2. The words in front of them become patterns.  Looser candidates, such as a
   masked address or a number in another notation, are linked to the patterns
   they follow.
3. On that graph of patterns and instances, scores spread in rounds: a pattern is
   as good as the instances it introduces, an instance as its patterns together.
4. Candidates behind patterns of high confidence are personal data too.

The graph holds one row per distinct link, so it is small against the texts, and
it is scored with joins and partial aggregates.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A run of digits is taken from its first digit, which keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
#: Candidates: numbers with any separators, and addresses with a masked at sign.
NUMBER = re.compile(r"(?<![0-9A-Za-z])\(?[0-9][0-9().\x20/-]{5,}[0-9](?![0-9A-Za-z])")
MASKED = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{1,63}){1,8}")
LAST_WORDS = re.compile(r"[^\W\d_]+")
#: Characters in front of an entity that may hold its pattern.
CONTEXT = 48

Span = tuple[int, int]


def emails(text: str) -> list[Span]:
    """Matches of local part, at sign and dotted domain, found from the at signs."""
    found, done, last, at = [], 0, 0, text.find("@")
    while at >= 0:
        if at >= done:
            from_ = max(done, last)
            start = from_ + len(text[from_:at].rstrip(LOCAL))
            if start < at and (domain := DOMAIN.match(text, at + 1)):
                done = domain.end()
                found.append((start, done))
        last = at + 1
        at = text.find("@", last)
    return found


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [d * 2 - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def certain(text: str) -> dict[str, list[Span]]:
    """Spans of each kind in code points, those that fail their check left out."""
    found = dict.fromkeys(KINDS, ())
    found["email"] = emails(text)
    if DIGIT.search(text):
        digits = lambda m: NOT_DIGIT.sub("", m.group())
        found["ip"] = [m.span() for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.group().split("."))]
        found["card"] = [m.span() for m in CARD.finditer(text) if 13 <= len(d := digits(m)) <= 19 and luhn(d)]
        found["phone"] = [m.span() for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return found


def candidates(text: str, taken: list[Span]) -> list[tuple[str, int, int]]:
    """Kind and span of looser matches that touch no certain one."""
    found = []
    if DIGIT.search(text):
        for m in NUMBER.finditer(text):
            n = len(NOT_DIGIT.sub("", m.group()))
            parts = m.group().split(".")
            kind = "ip" if len(parts) == 4 and all(p.isdigit() for p in parts) else "card" if 13 <= n <= 19 else "phone" if 7 <= n <= 12 else None
            if kind:
                found.append((kind, *m.span()))
    if "at)" in text or "at]" in text:
        found += [("email", *m.span()) for m in MASKED.finditer(text)]
    taken = sorted(taken)
    out, k = [], 0
    for kind, start, end in sorted(found, key=lambda f: f[1:]):
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if k == len(taken) or taken[k][0] >= end:
            out.append((kind, start, end))
    return out


def pattern(text: str, start: int) -> str:
    """The last two words in front of a position, in lower case."""
    return " ".join(w.lower() for w in LAST_WORDS.findall(text, max(0, start - CONTEXT), start)[-2:])


def digest(instance: str) -> str:
    """Stands for an instance of any length in the graph, which so holds no personal data itself."""
    return hashlib.blake2b(instance.encode(), digest_size=16).hexdigest()


ENTITY = "struct<kind:string,start:long,stop:long,known:boolean,pattern:string,instance:string>"


def _entities(documents: DataFrame) -> DataFrame:
    """``row`` (a number of its own), ``doc_id`` and ``entities`` of every document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        fields = ("kind", "start", "stop", "known", "pattern", "instance")
        kind = pa.struct(list(zip(fields, (pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.string(), pa.string()))))
        for batch in batches:
            found = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                spans = certain(text)
                known = [(kind, start, end, True) for kind in KINDS for start, end in spans[kind]]
                more = candidates(text, [s[1:3] for s in known])
                found.append(
                    [
                        dict(zip(fields, (*entity, pattern(text, entity[1]), digest(text[entity[1] : entity[2]]))))
                        for entity in known + [(*c, False) for c in more]
                    ]
                )
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(row, row + len(found)), pa.int64()), batch.column("doc_id"), pa.array(found, pa.list_(kind))],
                names=["row", "doc_id", "entities"],
            )
            row += len(found)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return stored(documents.select("doc_id", "text").mapInArrow(read, f"row long, doc_id {id_type}, entities array<{ENTITY}>"), "entities")


def score_patterns(links: DataFrame, rounds: int = 3, support: int = 3) -> DataFrame:
    """``kind``, ``pattern``, ``confidence`` from distinct links with ``known`` instances.

    Known instances score 1.  A pattern scores the sum of its instances over
    their number plus one, or 0 with fewer than ``support`` known ones; another
    instance scores the chance that at least one of its patterns is right.
    """
    scores = links.select("kind", "instance", F.col("known").cast("double").alias("score")).distinct()
    for step in range(rounds):
        patterns = (
            links.join(scores, ["kind", "instance"])
            .groupBy("kind", "pattern")
            .agg(F.sum("score").alias("sum"), F.count("*").alias("n"), F.count_if("known").alias("seeds"))
            .select("kind", "pattern", F.when(F.col("seeds") >= support, F.col("sum") / (F.col("n") + 1)).otherwise(0.0).alias("confidence"))
        )
        if step < rounds - 1:
            wrong = F.sum(F.log1p(-F.least("confidence", F.lit(1 - 1e-9))))
            scores = stored(
                links.join(patterns, ["kind", "pattern"])
                .groupBy("kind", "instance")
                .agg(F.max("known").alias("known"), wrong.alias("wrong"))
                .select("kind", "instance", F.when(F.col("known"), 1.0).otherwise(1 - F.exp("wrong")).alias("score")),
                "scores",
            )
    return patterns


def personal_data(documents: DataFrame, confidence: float = 0.7) -> DataFrame:
    """Spans of personal data in every document.

    Returns ``doc_id``, ``certain`` and ``spans``: arrays of (``place`` of the kind in
    ``KINDS``, ``start``, ``stop``) in that order, in code points, end exclusive.
    ``certain`` has the fixed formats, ``spans`` also what patterns of at least
    ``confidence`` introduce.  NULL and empty texts have none; each of repeated
    rows has its own.
    """
    rows = _entities(documents)
    each = rows.select("row", F.explode("entities").alias("e")).select("row", "e.*").where("pattern != ''")
    links = stored(each.groupBy("kind", "pattern", "instance").agg(F.max("known").alias("known")), "links")
    good = score_patterns(links).where(F.col("confidence") >= confidence).select("kind", "pattern")
    place = lambda kind: F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("int") - 1
    more = (
        each.where("NOT known")
        .join(good, ["kind", "pattern"], "left_semi")
        .groupBy("row")
        .agg(F.collect_list(F.struct(place(F.col("kind")).alias("place"), "start", "stop")).alias("more"))
    )
    known = F.transform(
        F.filter("entities", lambda e: e["known"]),
        lambda e: F.struct(place(e["kind"]).alias("place"), e["start"].alias("start"), e["stop"].alias("stop")),
    )
    return (
        rows.select("row", "doc_id", F.array_sort(known).alias("certain"))
        .join(more, "row", "left")
        .select("doc_id", "certain", F.when(F.col("more").isNull(), F.col("certain")).otherwise(F.array_sort(F.concat("certain", "more"))).alias("spans"))
    )
