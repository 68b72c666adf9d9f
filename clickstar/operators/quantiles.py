"""Exact and approximate quantiles per group.

Exact quantiles use the distributed position operator: values are ranged by
(group, value), each row learns its position within its group, and only the
few rows at the needed positions survive to the final aggregate. A group
holding most of the rows is therefore split over many tasks instead of being
collected into one buffer, as ``percentile`` would do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.operators.dimensions import bounded_broadcast
from clickstar.operators.positions import with_group_positions


def exact_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, probs: dict[str, float]
) -> DataFrame:
    """Linear-interpolation quantiles of non-NULL ``value`` per group.

    For probability p and n values the quantile sits at 0-based position
    p (n - 1) of the sorted values, interpolating between the neighbours.
    Returns the groups, ``n`` and one column per entry of ``probs``.
    """
    values = df.where(F.col(value).isNotNull()).select(*groups, value)
    positioned = with_group_positions(values, groups, [F.col(value).asc()], "_pos")
    sizes = values.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"))
    needed = []
    for name, p in probs.items():
        idx = (F.col("n") - 1) * F.lit(p)
        needed += [
            (F.floor(idx) + 1).alias(f"_lo_{name}"),
            (F.ceil(idx) + 1).alias(f"_hi_{name}"),
            (idx - F.floor(idx)).alias(f"_frac_{name}"),
        ]
    targets = sizes.select(*[F.col(g).alias(f"_key{i}") for i, g in enumerate(groups)], "n", *needed)
    targets = bounded_broadcast(targets)
    on = [F.col(g).eqNullSafe(F.col(f"_key{i}")) for i, g in enumerate(groups)]
    joined = positioned.join(targets, on)
    wanted = None
    for name in probs:
        hit = (F.col("_pos") == F.col(f"_lo_{name}")) | (F.col("_pos") == F.col(f"_hi_{name}"))
        wanted = hit if wanted is None else wanted | hit
    picked = joined.where(wanted)
    aggs = [F.first("n").alias("n")]
    for name in probs:
        aggs += [
            F.max(F.when(F.col("_pos") == F.col(f"_lo_{name}"), F.col(value))).alias(f"_vlo_{name}"),
            F.max(F.when(F.col("_pos") == F.col(f"_hi_{name}"), F.col(value))).alias(f"_vhi_{name}"),
            F.first(f"_frac_{name}").alias(f"_f_{name}"),
        ]
    result = picked.groupBy(*groups).agg(*aggs)
    return result.select(
        *groups,
        "n",
        *[
            (F.col(f"_vlo_{name}") + (F.col(f"_vhi_{name}") - F.col(f"_vlo_{name}")) * F.col(f"_f_{name}")).alias(name)
            for name in probs
        ],
    )


def approx_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles per group from mergeable sketches.

    ``percentile_approx`` keeps a bounded sketch per group and task and merges
    them after the shuffle, so a hot group costs no more memory than any
    other. Each result is one of the group's values, with rank error at most
    n / accuracy.
    """
    return df.where(F.col(value).isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, list(probs), accuracy).alias("quantiles"),
    )
