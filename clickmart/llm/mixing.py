"""Mix sources to target weights.

Every document gets a hash-random key.  Sorted by that key, each source is cut
where its running word count reaches the source's budget; a budget above the
source's size takes whole epochs first.  The prefix sums run in two levels:
over the sums of equal-width key ranges, then inside the one range that holds
the cut.  What remains is one small row per source (epochs, cut key, words of
the document at the cut), so the corpus itself is never sorted or shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.rows import carried, restored
from clickmart.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
BETWEEN_WORDS = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
#: Keys have 63 bits; their highest 12 name the range.
RANGE_SHIFT = 51


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _key(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """``source``, ``source_size``, ``target``: the words that each source gives to the mix.

    ``weights`` repeat over the sources in code point order, NULL last.  The
    mix holds ``share`` times all words.  No target exceeds ``most`` times its
    source; what a full source leaves goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = totals.withColumn("place", place).select(
        "source",
        "source_size",
        "place",
        F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("place") % len(weights) + 1).alias("weight"),
        (F.lit(float(most)) * F.col("source_size")).alias("room"),
    )
    # Sources fill up in the order of room per weight.  The level is the words
    # per unit of weight that the sources not yet full would take.
    fuller = Window.orderBy(F.col("room") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(fuller), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    return (
        weighed.withColumn("level", left / weight_left)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("room", F.col("weight") * F.col("level")).alias("target"))
    )


def _cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``epochs``, ``cut_key`` and ``cut_words`` (words taken of the document at the cut)."""
    budgets = targets.select(
        "*",
        F.expr("CASE WHEN source_size > 0 THEN bigint(target) DIV source_size ELSE 0 END").alias("epochs"),
        F.expr("CASE WHEN source_size > 0 THEN bigint(target) % source_size ELSE 0 END").alias("rest"),
    )
    rest = budgets.select(F.col("source").alias("of"), "rest")
    holds_cut = (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words"))

    ranged = sizes.withColumn("range", F.shiftrightunsigned("key", RANGE_SHIFT))
    so_far = Window.partitionBy("source").orderBy("range")
    ranges = (
        ranged.groupBy("source", "range")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(so_far) - F.col("words"))
        .join(rest, F.col("source").eqNullSafe(F.col("of")))
        .where(holds_cut)
        .select("of", F.col("range").alias("cut_range"), F.col("before").alias("range_before"), "rest")
    )
    in_range = Window.partitionBy("of").orderBy("key")
    cut = (
        ranged.join(ranges, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("cut_range")))
        .groupBy("of", "range_before", "rest", "key")
        .agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
        .withColumn("before", F.col("range_before") + F.sum("words").over(in_range) - F.col("words"))
        .where(holds_cut)
        .select("of", F.col("key").alias("cut_key"), F.expr("(rest - before) DIV rows").alias("cut_words"))
    )
    cuts = budgets.join(cut, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "rest")
    # Read back, its size is known, so Spark broadcasts it if it is small and documents stay where they are.
    return stored(cuts, "cuts")


def _part_taken(size: Column, key: Column) -> Column:
    """Words of a document that the last, partial epoch takes."""
    return (
        F.when(key < F.col("cut_key"), size)
        .when(key == F.col("cut_key"), F.least(F.col("cut_words"), size))
        .otherwise(F.lit(0).cast("long"))
    )


def _sizes(documents: DataFrame, seed: int) -> DataFrame:
    return stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), _key(seed).alias("key")), "sizes")


def mix_amounts(
    documents: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """Per document ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``.

    ``taken`` counts the words that the mix takes, repeats included; over a
    source they add up to its target, rounded down.  NULL and empty texts have
    size 0 and give nothing.  Rows equal in ``doc_id`` and ``text`` share one
    key; at the cut they give equal parts.  An empty table gives no rows.
    """
    sizes = _sizes(documents, seed)
    plan = _cuts(sizes, source_targets(sizes, weights, share, most)).withColumnRenamed("source", "of")
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("epochs") * F.col("size") + _part_taken(F.col("size"), F.col("key"))).alias("taken"),
    )


def mixed_documents(
    documents: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """The mix itself, with the columns of ``documents``.

    A document appears once per epoch that takes it.  The one at its source's
    cut appears with its first words only, so that the budget is met exactly.
    NULL and empty texts give nothing, and an empty table no rows.  Rows equal in
    ``doc_id`` and ``text`` share one key; at the cut they give equal parts.
    """
    sizes = _sizes(documents, seed)
    plan = _cuts(sizes, source_targets(sizes, weights, share, most)).select(
        F.struct("epochs", "cut_key", "cut_words").alias("cut"), F.col("source").alias("of")
    )
    text = F.col("text")
    size = word_count(text)
    lead = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    pieces = F.slice(F.split(text, BETWEEN_WORDS), F.lit(1), F.col("part").cast("int") + lead)
    none = F.array().cast("array<string>")
    texts = F.concat(
        F.when(size > 0, F.array_repeat(text, F.col("cut.epochs").cast("int"))).otherwise(none),
        F.when(F.col("part") <= 0, none)
        .when(F.col("part") >= size, F.array(text))
        .otherwise(F.array(F.array_join(pieces, ""))),
    )
    own = documents.select(*(c.alias(name) for name, c in carried(documents).items()), _key(seed).alias("key"), F.col("source").alias("from"))
    part = (
        F.when(F.col("key") < F.col("cut.cut_key"), size)
        .when(F.col("key") == F.col("cut.cut_key"), F.col("cut.cut_words"))
        .otherwise(0)
    )
    joined = own.join(plan, F.col("from").eqNullSafe(F.col("of"))).withColumn("part", part)
    mixed = restored(joined.withColumn("text", F.explode(texts)), documents)
    if "n_chars" not in documents.columns:
        return mixed
    return mixed.withColumn("n_chars", F.char_length("text").cast("long"))
