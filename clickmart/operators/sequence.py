"""Ordered sequences within a key, safe against hot keys.

Positions, next and previous rows are window functions over
``partitionBy(key).orderBy(...)``.  A plain window sends every row of a key to
one task, and the export has such keys: all rows without a device id share
the NULL session key, and a monitoring device sends a tenth of all rows.

``sequence_within`` therefore splits hot keys.  A sample of about a hundred rows
per million, of the key columns alone, tells whether any key is above ``hot_key_rows``.
Such keys are cut at sampled rows of their own order, about ``chunk_rows`` apart,
so a burst within one second is cut as finely as a quiet week.  Without such keys,
which is the usual case, the rest is a plain window over one scan.

With them, the window runs per ``(key, chunk)``.  A small per-chunk table (row
count, first and last row) then supplies each chunk's position offset and the
row just before and after it, so positions and neighbours are exactly those of
one window over the whole key.  Normal keys keep a NULL chunk.  Both small
tables are cached first: their size is then known, and Spark broadcasts them
only if they are small enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_seq_chunk"
DEFAULT_HOT_KEY_ROWS = 2_000_000
DEFAULT_CHUNK_ROWS = 1_000_000
# Expected sampled rows of a key right at the hot threshold.
DETECTION_SAMPLE_ROWS = 200

_HOT_KEY = "_seq_hot_key"
_CUTS = "_seq_cuts"


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _hot(i: int) -> str:
    return f"{_HOT_KEY}{i}"


def _key_match(left: DataFrame, keys: list[str], right: DataFrame) -> Column:
    # NULL is a key value of its own: all rows without a device share one key.
    cond = F.lit(True)
    for i, k in enumerate(keys):
        cond = cond & left[k].eqNullSafe(right[_hot(i)])
    return cond


def _sized(df: DataFrame) -> DataFrame:
    """``df`` cached and filled, so that Spark plans joins by its true size."""
    cached = df.cache()
    cached.count()
    return cached


def _has_hot_key(df: DataFrame, keys: list[str], hot_key_rows: int) -> bool:
    """Whether a sample of the rows finds a hot key; reads no other columns than ``keys``."""
    fraction = min(1.0, DETECTION_SAMPLE_ROWS / hot_key_rows)
    sample = df.select(*keys).where(F.rand(1) <= F.lit(fraction))
    # Half the threshold leaves room for chance; the cuts decide.
    return not sample.groupBy(*keys).count().where(F.col("count") > F.lit(hot_key_rows * fraction / 2)).isEmpty()


def _hot_key_cuts(df: DataFrame, keys: list[str], order: list[str], hot_key_rows: int, chunk_rows: int) -> DataFrame:
    """Per hot key the rows of its order at which it is cut."""
    hot = [_hot(i) for i in range(len(keys))]
    fraction = min(1.0, DETECTION_SAMPLE_ROWS / hot_key_rows)
    # A hash chooses the rows, so a task that runs again chooses the same ones.
    chosen = F.pmod(F.xxhash64(*keys, *order), F.lit(1 << 30)) < F.lit(int(fraction * (1 << 30)))
    per_key = Window.partitionBy(*hot)
    return (
        df.where(chosen)
        .select(*[F.col(k).alias(h) for k, h in zip(keys, hot)], F.struct(*order).alias("_row"))
        .withColumn("_n", F.count(F.lit(1)).over(per_key))
        .where(F.col("_n") > F.lit(hot_key_rows * fraction))
        .withColumn("_place", F.row_number().over(per_key.orderBy("_row")))
        .where(F.col("_place") % F.lit(max(1, round(chunk_rows * fraction))) == 0)
        .groupBy(*hot)
        .agg(F.collect_set("_row").alias(_CUTS))
    )


def assign_chunks(
    df: DataFrame,
    key: str | Sequence[str],
    order: str | Sequence[str],
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> tuple[DataFrame, bool]:
    """Add ``_seq_chunk``, and tell whether any key is split.

    It is NULL for normal keys.  Chunks of a hot key are non-decreasing in
    ``order``, so ordering by ``(chunk, *order)`` equals ordering by ``order``.
    Rows equal in all of ``order`` share a chunk.
    """
    keys, order = _keys(key), _keys(order)
    whole = df.withColumn(CHUNK, F.lit(None).cast("long"))
    if hot_key_rows is None or not _has_hot_key(df, keys, hot_key_rows):
        return whole, False
    cuts = _sized(_hot_key_cuts(df, keys, order, hot_key_rows, chunk_rows))
    if cuts.isEmpty():
        cuts.unpersist()
        return whole, False
    row = F.struct(*order)
    before = F.when(F.col(_CUTS).isNotNull(), F.size(F.filter(_CUTS, lambda cut: cut < row)))
    tagged = df.join(cuts, _key_match(df, keys, cuts), "left").withColumn(CHUNK, before.cast("long"))
    return tagged.select(*df.columns, CHUNK), True


def sequence_within(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
    prev: bool = False,
    count: bool = False,
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Number rows within ``key`` by ``order`` and attach neighbouring rows.

    With ``count`` also adds ``seq_count``, the number of rows of the key.

    Adds ``seq_pos`` (1-based, long), ``seq_has_next`` and ``next_<c>`` for each
    ``carry`` column, and with ``prev`` also ``seq_has_prev`` and ``prev_<c>``.
    ``order`` starts with a numeric time column; rows equal in ``order`` are
    further ordered by the ``carry`` columns, and remaining ties are rows that
    agree in every column used, so which of them comes first is immaterial.
    Ordering is ascending with NULLs first.
    """
    keys = _keys(key)
    hot = [_hot(i) for i in range(len(keys))]
    order = list(order)
    carry = list(carry)
    cols = order + [c for c in carry if c not in order]
    chunked, split = assign_chunks(df, key, cols, hot_key_rows, chunk_rows)
    w = Window.partitionBy(*keys, CHUNK).orderBy(*[F.col(c).asc_nulls_first() for c in cols])

    inside = [
        F.row_number().over(w).alias("_seq_local"),
        F.lead(F.lit(1)).over(w).isNotNull().alias("_seq_next_in"),
        *[F.lead(c).over(w).alias(f"_seq_next_{c}") for c in carry],
    ]
    if count:
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        inside.append(F.count(F.lit(1)).over(whole).alias("_seq_count_in"))
    if prev:
        inside.append(F.lag(F.lit(1)).over(w).isNotNull().alias("_seq_prev_in"))
        inside += [F.lag(c).over(w).alias(f"_seq_prev_{c}") for c in carry]
    out = chunked.select("*", *inside)

    if split:
        row = F.struct(*[F.col(c) for c in cols])
        carried = lambda end: F.struct(F.lit(True).alias("_seq_row"), *[F.col(end).getField(c).alias(c) for c in carry])
        per_chunk = (
            chunked.where(F.col(CHUNK).isNotNull())
            .groupBy(*[F.col(k).alias(h) for k, h in zip(keys, hot)], F.col(CHUNK).alias("_seq_c"))
            .agg(
                F.count(F.lit(1)).alias("_seq_rows"),
                F.min(row).alias("_seq_first"),
                F.max(row).alias("_seq_last"),
            )
            .withColumns({"_seq_first": carried("_seq_first"), "_seq_last": carried("_seq_last")})
        )
        cw = Window.partitionBy(*hot).orderBy("_seq_c")
        earlier = cw.rowsBetween(Window.unboundedPreceding, -1)
        # One row per chunk of a hot key: bounded by rows / chunk_rows + hot keys.
        bounds = _sized(
            per_chunk.select(
                *hot,
                "_seq_c",
                F.coalesce(F.sum("_seq_rows").over(earlier), F.lit(0)).alias("_seq_offset"),
                F.lead("_seq_first").over(cw).alias("_seq_after"),
                F.lag("_seq_last").over(cw).alias("_seq_before"),
                F.sum("_seq_rows").over(Window.partitionBy(*hot)).alias("_seq_total"),
            )
        )
        out = out.join(
            bounds,
            _key_match(out, keys, bounds) & (out[CHUNK] == bounds["_seq_c"]),
            "left",
        )

    def edge(name: str, field: str | None = None) -> Column:
        # The row just before or after this chunk; NULL for normal keys.
        if not split:
            return F.lit(None)
        return F.col(name) if field is None else F.col(name).getField(field)

    offset = F.coalesce(F.col("_seq_offset"), F.lit(0)) if split else F.lit(0)
    final = [
        (F.col("_seq_local") + offset).cast("long").alias("seq_pos"),
        (F.col("_seq_next_in") | edge("_seq_after").isNotNull()).alias("seq_has_next"),
        *[
            F.when(F.col("_seq_next_in"), F.col(f"_seq_next_{c}")).otherwise(edge("_seq_after", c)).alias(f"next_{c}")
            for c in carry
        ],
    ]
    if count:
        total = F.coalesce(F.col("_seq_total"), F.col("_seq_count_in")) if split else F.col("_seq_count_in")
        final.append(total.cast("long").alias("seq_count"))
    if prev:
        final.append((F.col("_seq_prev_in") | edge("_seq_before").isNotNull()).alias("seq_has_prev"))
        final += [
            F.when(F.col("_seq_prev_in"), F.col(f"_seq_prev_{c}")).otherwise(edge("_seq_before", c)).alias(f"prev_{c}")
            for c in carry
        ]
    return out.select(*df.columns, CHUNK, *final)


def running(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    largest: bool = False,
    before: bool = False,
) -> DataFrame:
    """Running sum of ``value`` up to and including each row, or ``before`` it; or the ``largest`` one so far.

    ``df`` must come from ``sequence_within`` or ``assign_chunks``: the window reuses their
    chunks, and per-chunk totals of hot keys carry the result across chunk boundaries.
    A sum of no rows is 0, the largest of none NULL.
    """
    keys = _keys(key)
    hot = [_hot(i) for i in range(len(keys))]
    fold = F.max if largest else F.sum
    w = (
        Window.partitionBy(*keys, CHUNK)
        .orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .rowsBetween(Window.unboundedPreceding, -1 if before else Window.currentRow)
    )
    valued = df.withColumn("_run_value", value)
    local = valued.withColumn("_run_local", fold("_run_value").over(w))
    per_chunk = (
        valued.where(F.col(CHUNK).isNotNull())
        .groupBy(*[F.col(k).alias(h) for k, h in zip(keys, hot)], F.col(CHUNK).alias("_run_c"))
        .agg(fold("_run_value").alias("_run_total"))
    )
    cw = Window.partitionBy(*hot).orderBy("_run_c").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(*hot, "_run_c", fold("_run_total").over(cw).alias("_run_offset"))
    joined = local.join(
        offsets,
        _key_match(local, keys, offsets) & (local[CHUNK] == offsets["_run_c"]),
        "left",
    )
    parts = [F.col("_run_local"), F.col("_run_offset")]
    total = F.greatest(*parts) if largest else sum(F.coalesce(part, F.lit(0)) for part in parts)
    return joined.withColumn(name, total).drop("_run_value", "_run_local", *hot, "_run_c", "_run_offset")


def running_count(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    flag: str,
    name: str,
) -> DataFrame:
    """Running number of rows with ``flag`` true, up to and including each row."""
    return running(df, key, order, F.col(flag).cast("long"), name)
