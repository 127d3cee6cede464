"""Bounded, repeatable samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.storage import stored

#: Rows of each label in a sample of very many labels.
LEAST = 20


def fold(doc_id: Column, folds: int) -> Column:
    """CRC-32 of the id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(rows: DataFrame, label: str, per_label: int, rows_in_all: int) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of ``doc_id``.

    Every label has a part in it, and smaller ones come whole.  Where that would make
    more than ``rows_in_all``, there are fewer rows of each label, but about ``LEAST``.
    """
    counts = stored(rows.groupBy(label).agg(F.count("*").alias("label_rows")), "labels")
    labels = counts.count()
    if not labels:
        return rows.limit(0)
    each = min(per_label, max(LEAST, rows_in_all // labels))
    uniform = F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = rows.join(counts, label).where(uniform < each / F.col("label_rows")).drop("label_rows")
    return chosen.orderBy(uniform, "doc_id").limit(2 * each * labels)
