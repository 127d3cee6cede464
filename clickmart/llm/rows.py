"""Documents on their way through Python: their columns in ``row``, and their text once."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_row(documents: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``row`` holds ``columns``; ``text`` follows as bytes unless ``row`` has it."""
    row = F.struct(*(c.alias(name) for name, c in columns.items())).alias("row")
    text = [] if "text" in columns else [F.col("text").cast("binary").alias("text")]
    return documents.select(row, *text)


def texts_of(batch: pa.RecordBatch) -> pa.Array:
    """The texts of a batch as bytes."""
    if "text" in batch.schema.names:
        return batch.column("text")
    return batch.column("row").field("text").cast(pa.binary())


def carried(documents: DataFrame) -> dict[str, Column]:
    """All columns of ``documents`` under names that clash with no result; see ``restored``."""
    return {"text" if c == "text" else f"c{k}": F.col(f"`{c}`") for k, c in enumerate(documents.columns)}


def restored(result: DataFrame, documents: DataFrame) -> DataFrame:
    """The columns that ``carried`` renamed, as ``documents`` has them."""
    return result.select(*(F.col(name).alias(c) for name, c in zip(carried(documents), documents.columns)))
