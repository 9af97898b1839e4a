"""Helpers shared by the corpus operators: bounded Arrow batches, schemas and broadcasts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def small_batches(batches: Iterator[pa.RecordBatch], text: str = "text",
                  max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        start = held = 0
        for i, size in enumerate(sizes.tolist()):
            if held and held + size > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        yield batch.slice(start)


def with_fields(schema: StructType, more: str) -> StructType:
    """``schema`` with the fields of a DDL string after its own."""
    return StructType([*schema.fields, *StructType.fromDDL(more).fields])


def sized(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Mark a staged table of few columns for broadcasting if it has at most ``rows`` rows.

    A larger one is joined by a shuffle, whose skewed partitions Spark splits.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
