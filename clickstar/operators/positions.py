"""Distributed positions and running totals over a global order.

A global order normally means ``Window.orderBy(...)`` without a partition,
which moves every row into one task. These operators instead range-partition
the rows on the order keys, number or accumulate inside each range, and add
the totals of all earlier ranges from a table with one row per range. That
table is bounded by the number of ranges, so broadcasting it is safe at any
data size. Work per task stays proportional to rows per range.

Ties on the order keys must be either impossible or harmless (rows that are
identical in every column may swap places without changing the output).
Pass ``split_ties=True`` to add a scan-order tiebreaker so a huge group of
equal keys is still spread over many ranges.

The ranged rows are checkpointed (to the session's shared checkpoint
folder) before they are counted and numbered. Range bounds come from
sampling, and a second evaluation that reads fewer columns may sample
different bounds; reading one fixed copy keeps counts and positions
consistent, and lets a lost executor's work be redone from that copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.session import shared_dir, shuffle_partitions

_PART = "_range_part"
_LOCAL = "_range_local"
_OFFSET = "_range_offset"
_TIE = "_range_tie"

# monotonically_increasing_id puts the partition index in the upper 31 bits
# and the row's index within the partition in the lower 33 bits.
_LOCAL_BITS = 33


def _fixed(ranged: DataFrame) -> DataFrame:
    """Materialise range-partitioned rows once, keeping their partitions."""
    shared_dir(ranged.sparkSession)
    return ranged.checkpoint(eager=True)


def _as_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def with_positions(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "position",
    partitions: int | None = None,
    split_ties: bool = False,
) -> DataFrame:
    """Add ``name``: the row's 1-based position in ``order``, gap-free.

    String entries in ``order`` sort ascending with NULLs last. One range
    shuffle of ``df``; positions within a range come from the row index
    after a local sort, offsets from per-range counts.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    keys = _as_columns(order)
    if split_ties:
        df = df.withColumn(_TIE, F.monotonically_increasing_id())
        keys = keys + [F.col(_TIE).asc()]
    ranged = _fixed(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys))
    tagged = ranged.withColumn(_PART, F.spark_partition_id()).withColumn(
        _LOCAL,
        F.monotonically_increasing_id()
        - F.shiftleft(F.spark_partition_id().cast("long"), _LOCAL_BITS),
    )
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_range_rows"))
    offsets = counts.select(
        _PART,
        F.coalesce(
            F.sum("_range_rows").over(
                Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias(_OFFSET),
    )
    out = tagged.join(F.broadcast(offsets), _PART).withColumn(
        name, (F.col(_OFFSET) + F.col(_LOCAL) + 1).cast("long")
    )
    drop = [_PART, _LOCAL, _OFFSET] + ([_TIE] if split_ties else [])
    return out.drop(*drop)


def with_group_positions(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Positions 1..n_g restarting for each group of ``groups``.

    Rows are positioned globally by (groups, order); each group's first global
    position comes from a per-group minimum, so a hot group is still spread
    over many ranges instead of one task.
    """
    positioned = with_positions(
        df, [F.col(g).asc_nulls_last() for g in groups] + list(order), "_global_pos", partitions
    )
    starts = positioned.groupBy(*groups).agg(F.min("_global_pos").alias("_group_start"))
    starts = starts.select(*[F.col(g).alias(f"_start_key{i}") for i, g in enumerate(groups)], "_group_start")
    # Few groups are looked up on the map side, so that a hot one is not gathered by the join.
    from clickstar.operators.dimensions import bounded_broadcast

    starts = bounded_broadcast(starts)
    on = [F.col(g).eqNullSafe(F.col(f"_start_key{i}")) for i, g in enumerate(groups)]
    return positioned.join(starts, on).select(
        *df.columns, (F.col("_global_pos") - F.col("_group_start") + 1).alias(name)
    )


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    values: Sequence[str],
    prefix: str = "cum_",
    groups: Sequence[str] = (),
    inclusive: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Add running sums of ``values`` along ``order``, restarting per group.

    For each value column ``v`` a column ``prefix + v`` holds the sum over
    rows earlier in the order (and the row itself when ``inclusive``). Keys
    should be unique within a group, as after aggregating by them.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    group_cols = [F.col(g).asc_nulls_last() for g in groups]
    keys = group_cols + _as_columns(order)
    ranged = _fixed(df.repartitionByRange(n, *keys)).withColumn(_PART, F.spark_partition_id())
    frame_end = Window.currentRow if inclusive else -1
    local_window = (
        Window.partitionBy(_PART, *groups)
        .orderBy(*_as_columns(order))
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    local = ranged.select(
        "*",
        *[F.coalesce(F.sum(v).over(local_window), F.lit(0)).alias(f"_local_{v}") for v in values],
    )
    totals = ranged.groupBy(_PART, *groups).agg(*[F.sum(v).alias(f"_part_{v}") for v in values])
    earlier = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        F.col(_PART).alias("_off_part"),
        *[F.col(g).alias(f"_off_key{i}") for i, g in enumerate(groups)],
        *[F.coalesce(F.sum(f"_part_{v}").over(earlier), F.lit(0)).alias(f"_off_{v}") for v in values],
    )
    join_on = [F.col(_PART) == F.col("_off_part")] + [
        F.col(g).eqNullSafe(F.col(f"_off_key{i}")) for i, g in enumerate(groups)
    ]
    joined = local.join(offsets, join_on)
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{v}") + F.col(f"_local_{v}")).alias(f"{prefix}{v}") for v in values],
    )
