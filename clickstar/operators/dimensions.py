"""Surrogate-key dimensions and size-checked lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.operators.positions import with_positions
from clickstar.session import shared_dir

# Largest dimension that is broadcast to every task, in bytes of its values.
# Beyond it the lookup falls back to a shuffled join on the key.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def distinct_members(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``keys``; NULL is a member like any other.

    Runs as a partial aggregation on each task before the shuffle, so a
    hot key costs one row per task, not one row per session.
    """
    return df.select(*keys).distinct()


# Largest member count numbered with one ordered window in a single task.
# Larger member sets are numbered by the distributed position operator.
MAX_SINGLE_TASK_MEMBERS = 100_000


def surrogate_keys(members: DataFrame, keys: Sequence[str | Column], id_col: str,
                   single_task_limit: int = MAX_SINGLE_TASK_MEMBERS) -> DataFrame:
    """Number members 1..K in ascending key order, NULLs last.

    The members are stored and counted first. Up to ``single_task_limit``
    members are numbered with a plain ordered window (one small task); a
    dimension that grows with the data (junk codes, free text) beyond that
    goes through the distributed position operator instead.
    """
    shared_dir(members.sparkSession)
    stored = members.checkpoint()
    order = [F.col(k).asc_nulls_last() if isinstance(k, str) else k for k in keys]
    if stored.count() <= single_task_limit:
        numbered = stored.withColumn(id_col, F.row_number().over(Window.orderBy(*order)).cast("long"))
    else:
        numbered = with_positions(stored, order, id_col)
    return numbered.select(id_col, *[c for c in members.columns])


def bounded_broadcast(dim: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Store ``dim``, measure it, and mark it for broadcast only when small.

    A dimension with more than ``max_bytes`` of values is joined with a
    shuffle instead. The stored copy belongs to this call alone, so sessions that
    land later are never hidden by an earlier one.
    """
    shared_dir(dim.sparkSession)
    stored = dim.checkpoint()
    width = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 8 for c in dim.columns), F.lit(0))
    size = stored.agg(F.sum(width)).first()[0] or 0
    return F.broadcast(stored) if size <= max_bytes else stored


def lookup(fact: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join on natural keys; a NULL key never matches."""
    return fact.join(dim, list(on), how)
