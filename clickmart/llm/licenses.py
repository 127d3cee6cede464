"""Find licence notices in documents with a positional index of rare words.

The index holds a few notices as word sequences.  Every word of them has an
inverse document frequency over the corpus, and each notice is looked up by the
rarest word of its key phrase: where that stands in a document, the word's position in the notice
says where the notice would begin.  There the rest is compared by position, and
the notice's key phrase has to stand in its place word for word.

Everything is a Spark expression; a text is split once and no row leaves its task.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Characters beyond ASCII whose lower case is an ASCII letter, or begins with one.
FOLDING_TO_ASCII = ("K", "İ")


class Notice(NamedTuple):
    """``text`` with the ``key`` phrase in it; ``share`` of the words have to agree."""

    label: str
    key: str
    text: str
    share: float = 1.0


#: Names of licences, each found wherever its words stand in a row.
PHRASES = (
    Notice("gpl", "gnu general public license", "gnu general public license"),
    Notice("apache", "apache license", "apache license"),
    Notice("cc-by", "cc by", "cc by"),
    Notice("mit", "mit license", "mit license"),
)
#: Opening words of common licence texts and names of further licences.
NOTICES = (
    Notice("apache", "apache license version 2 0", "licensed under the apache license version 2 0", 0.75),
    Notice("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted", 0.8),
    Notice("cc-by-nc", "cc by nc", "licensed under cc by nc", 0.6),
    Notice("cc-by-sa", "cc by sa", "licensed under cc by sa", 0.6),
    Notice("gpl", "gnu general public license", "under the terms of the gnu general public license as published by the free software foundation", 0.8),
    Notice("isc", "permission to use copy modify and or distribute this software", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", 0.8),
    Notice("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    Notice("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software", 0.8),
    Notice("mpl", "mozilla public license", "mozilla public license"),
    Notice("unlicense", "free and unencumbered software", "this is free and unencumbered software released into the public domain", 0.7),
)


def words(text: Column) -> Column:
    """Lower-case words; NULL gives none."""
    for c in FOLDING_TO_ASCII:
        text = F.replace(text, F.lit(c), F.lit("ª"))
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def word_weights(documents: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency over all documents; one row per word of the index comes back.

    A word that every document has still weighs a little, so no notice is without weight.
    """
    found = documents.select(F.explode(F.array_union(F.array_intersect(words(F.col("text")), _strings(vocabulary)), F.array(F.lit("")))).alias("word"))
    counts = {row["word"]: row["count"] for row in found.groupBy("word").count().collect()}
    total = counts.pop("", 0)
    return {w: math.log((2 + total) / (1 + counts.get(w, 0))) for w in vocabulary}


def _entry(notice: Notice, weights: dict[str, float]) -> Column:
    """A notice as the index has it, with its rarest word first in line."""
    text, key = notice.text.split(), notice.key.split()
    key_at = next(k for k in range(len(text)) if text[k : k + len(key)] == key)
    # Every place has the key phrase, so the rarest word of that finds them all.
    rarest = max(range(key_at, key_at + len(key)), key=lambda k: (weights[text[k]], text[k], -k))
    total = sum(weights[w] for w in text)
    return F.struct(
        F.lit(notice.label).alias("label"),
        _strings(text).alias("text"),
        F.array(*(F.lit(weights[w] / total) for w in text)).alias("weights"),
        _strings(key).alias("key"),
        F.lit(key_at).alias("key_at"),
        F.lit(text[rarest]).alias("rare"),
        F.lit(rarest).alias("rare_at"),
        F.lit(notice.share).alias("share"),
    )


def _places(entries: list[Column], seen: Column, in_text: Column) -> Column:
    """``label``, ``start`` and ``score`` of every notice found in ``in_text``."""

    def starts(entry: Column) -> Column:
        at = F.filter(F.sequence(F.lit(0), F.size(in_text) - 1), lambda i: F.get(in_text, i) == entry["rare"])
        return F.transform(at, lambda i: i - entry["rare_at"])

    def compared(entry: Column, start: Column) -> Column:
        agrees = lambda w, k: F.when(F.get(in_text, start + k) == entry["text"][k], w).otherwise(0.0)
        return F.struct(
            entry["label"].alias("label"),
            start.alias("start"),
            F.aggregate(F.transform(entry["weights"], agrees), F.lit(0.0), lambda a, b: a + b).alias("score"),
        )

    def found(entry: Column) -> Column:
        has_key = lambda s: F.when(
            s + entry["key_at"] >= 0, F.slice(in_text, s + entry["key_at"] + 1, F.size(entry["key"])) == entry["key"]
        ).otherwise(False)
        near = F.transform(F.filter(starts(entry), has_key), lambda s: compared(entry, s))
        return F.filter(near, lambda place: place["score"] >= entry["share"] - 1e-9)

    present = F.filter(F.array(*entries), lambda entry: F.array_contains(seen, entry["rare"]))
    return F.flatten(F.transform(present, found))


def license_notices(documents: DataFrame) -> DataFrame:
    """Licence names and notices in every document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of licence names),
    ``first_word`` and ``last_word`` (their smallest and largest position, from 0,
    or NULL), ``base_labels`` and ``labels`` (with those of whole notices; sorted and
    joined by commas) and ``score`` (the highest agreement with an entry, by word
    weight; 0 without any).  NULL and empty texts have no words and no labels;
    repeated rows are each read.
    """
    vocabulary = sorted({w for notice in PHRASES + NOTICES for w in notice.text.split()})
    weights = word_weights(documents, vocabulary)
    phrases = [_entry(n, weights) for n in PHRASES]
    notices = [_entry(n, weights) for n in NOTICES]
    split = documents.select("doc_id", words(F.col("text")).alias("words"))
    seen = split.withColumn("seen", F.array_intersect("words", _strings(vocabulary)))
    placed = seen.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        _places(phrases, F.col("seen"), F.col("words")).alias("base"),
        _places(notices, F.col("seen"), F.col("words")).alias("more"),
    )
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
    every = F.concat("base", "more")
    return placed.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base")["start"]).cast("long").alias("first_word"),
        F.array_max(F.col("base")["start"]).cast("long").alias("last_word"),
        joined(F.col("base")).alias("base_labels"),
        joined(every).alias("labels"),
        F.least(F.coalesce(F.array_max(every["score"]), F.lit(0.0)), F.lit(1.0)).alias("score"),
    )
