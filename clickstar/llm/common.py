"""Helpers shared by the training-data operators: Arrow text access and batch bounds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

# Largest Arrow batch handed to a Python worker, so that a run of very long
# texts cannot fill its memory.
BATCH_BYTES = 16 * 1024 * 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder``, read with bounded Arrow batches."""
    bound_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def bound_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to Python workers by bytes as well as by rows."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column, and the bounds of each row in them.

    Row ``i`` is ``data[bounds[i]:bounds[i + 1]]``; a null is an empty row.
    """
    column = column.cast(pa.binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), bounds.astype(np.int64)


def byte_rows(column: pa.Array) -> list[bytes]:
    """Each row of a text or binary column as bytes; a null is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def row_groups(bounds: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``most`` bytes, or of one longer row."""
    start = 0
    while start < len(bounds) - 1:
        end = int(np.searchsorted(bounds, bounds[start] + most, side="right")) - 1
        end = max(end, start + 1)
        yield start, end
        start = end


def free_name(df: DataFrame, name: str) -> str:
    """``name`` for a passing column, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def with_columns(batch: pa.RecordBatch, new: dict[str, pa.Array]) -> pa.RecordBatch:
    """``batch`` with columns added, or replaced where a name is taken."""
    kept = [n for n in batch.schema.names if n not in new]
    return pa.RecordBatch.from_arrays([batch.column(n) for n in kept] + list(new.values()), kept + list(new))


def schema_with(df: DataFrame, new: str) -> str:
    """DDL of ``df``'s columns followed by those of ``new``, which win name clashes."""
    fields = [f.strip() for f in new.split(",")]
    taken = {f.split()[0] for f in fields}
    return ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name not in taken] + fields)
