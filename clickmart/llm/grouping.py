"""Groups that Python code inside tasks sees whole, at a bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_blocks(df: DataFrame, size: Column, member: str, block: int) -> DataFrame:
    """Adds ``low`` and ``high`` so that any two rows of a group meet, at most about ``2 * block`` at a time.

    A group of ``size`` rows is dealt into blocks by a hash of ``member``; each
    row is repeated for every pair of blocks that has its own.  Groups of up to
    ``block`` rows stay whole and are not repeated.
    """
    blocks = F.ceil(size / block)
    own = F.pmod(F.xxhash64(member), blocks)
    return (
        df.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("own", "other")
    )


def map_groups(
    df: DataFrame, keys: list[str], function: Callable[[pa.Table], list[tuple]], schema: str, types: list[pa.DataType]
) -> DataFrame:
    """``function`` applied to the rows of each group, given as one Arrow table; it returns rows.

    ``keys`` are integer columns.  Rows are dealt out by key and sorted, and
    groups are cut from the stream of batches, so small groups cost little and a
    task holds one batch and one group.
    """
    names = [f.split()[0] for f in schema.split(", ")]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None

        def output(tables: list[pa.Table]) -> pa.RecordBatch:
            rows = [row for table in tables for row in function(table)]
            columns = list(zip(*rows)) or [()] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
            changes = np.zeros(table.num_rows - 1, bool)
            for key in keys:
                values = table.column(key).to_numpy()
                changes |= values[1:] != values[:-1]
            starts = [0, *(np.flatnonzero(changes) + 1).tolist()]
            yield output([table.slice(a, b - a) for a, b in zip(starts, starts[1:])])
            rest = table.slice(starts[-1])
        if rest is not None:
            yield output([rest])

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(apply, schema)
