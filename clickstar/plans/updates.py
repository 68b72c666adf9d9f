"""A stored star schema kept up to date as export files land.

Each session counts once, by its latest delivery. The fact is split by the
period, a month or a day, in which a session began. A batch finds the earlier
versions of its sessions by key, then rewrites only the periods that lose or
gain rows. For every period the fact's totals by dimension id are stored beside
it, and the marts add these up, so that neither marts nor checks read the whole
fact again.

Dimensions only grow: members keep their ids, so that periods which are not
rewritten stay right. State lives in one folder (see ``FileBatches``), where
each batch writes to folders of its own:

- ``dim_<name>/batch=<n>``: the members that batch ``n`` added.
- ``fact/batch=<n>/period=<p>`` and ``totals/...``: the periods it rewrote.
- ``periods/batch=<n>``: for every period, the batch that holds its current rows.
- ``marts/batch=<n>``, ``behaviour/batch=<n>``, ``integrity/batch=<n>``.

What readers see changes only when the batch is marked as applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar import schema as S
from clickstar.functions.columns import safe_ratio, utc_date
from clickstar.operators.aggregates import BEHAVIOUR_MEASURES, with_rate
from clickstar.operators.dimensions import bounded_broadcast, surrogate_keys
from clickstar.plans.deliveries import DELIVERY_ORDER, current_sessions
from clickstar.plans.incremental import FileBatches
from clickstar.plans.ingest import landed_sessions
from clickstar.plans.warehouse import DIMENSIONS, ID_COLUMNS, NATURAL_KEYS, fct_sessions, with_natural_keys
from clickstar.session import shared_dir

# The marts' name for each dimension they group by, and the columns they show of it.
GROUPINGS = {
    "month": ("date", ["month_name"]),
    "visitor": ("visitor", ["visitor_type"]),
    "traffic": ("traffic", ["traffic_type"]),
    "device": ("device", ["browser", "operating_systems"]),
}
MART_COLUMNS = ["month_name", "visitor_type", "traffic_type", "browser", "operating_systems"]
# How a period is written: by month, or by day where months are too large to rewrite.
MONTHS, DAYS = "yyyy-MM", "yyyy-MM-dd"
NO_START = "none"


class WarehouseUpdates(FileBatches):
    """Dimensions, session fact and marts over the current sessions; ``period`` must stay the same for a folder."""

    def __init__(self, spark: SparkSession, state_dir: str, period: str = MONTHS):
        super().__init__(spark, state_dir)
        self.period = period

    def dim(self, name: str, last: int | None = None) -> DataFrame | None:
        """The members of a dimension as of a committed batch."""
        members = self._read(f"dim_{name}")
        last = self.last_batch() if last is None else last
        return None if members is None or not last else members.where(F.col("batch") <= last).drop("batch")

    def _periods(self, last: int) -> dict[str, int]:
        """For each period the batch that holds it; there are no more than days in the calendar."""
        return {r.period: r.held_by for r in self.spark.read.parquet(f"{self.state}/periods/batch={last}").collect()} if last else {}

    def _stored(self, table: str, periods: dict[str, int]) -> DataFrame | None:
        """The given periods of ``fact`` or ``totals``."""
        if not periods:
            return None
        folder = f"{self.state}/{table}"
        schema = self.spark.read.parquet(f"{folder}/batch={max(periods.values())}").drop("period").schema
        read = self.spark.read.schema(schema.add("period", "string")).option("basePath", folder)
        return read.parquet(*[f"{folder}/batch={batch}/period={period}" for period, batch in periods.items()]).drop("batch")

    def fact(self) -> DataFrame | None:
        """The session fact as of the last committed batch."""
        return self._stored("fact", self._periods(self.last_batch()))

    def marts(self) -> DataFrame | None:
        """All conversion marts in one table, as of the last committed batch."""
        last = self.last_batch()
        return self.spark.read.parquet(f"{self.state}/marts/batch={last}") if last else None

    def integrity_report(self) -> DataFrame:
        """The checks of every committed batch."""
        return self._read("integrity").where(F.col("batch") <= self.last_batch())

    def _grow(self, name: str, sessions: DataFrame, batch: int) -> DataFrame:
        """Add unseen members of a dimension under the next free ids; returns all members."""
        keys, path = NATURAL_KEYS[name], f"{self.state}/dim_{name}/batch={batch}"
        members, known, first = sessions.select(*keys).distinct(), self.dim(name, batch - 1), 0
        if known is not None:
            same = [members[k].eqNullSafe(known[k]) for k in keys]
            members = members.join(known, same, "left_anti")
            first = known.agg(F.max(ID_COLUMNS[name])).first()[0] or 0
        added = surrogate_keys(members, keys, ID_COLUMNS[name]).withColumn(ID_COLUMNS[name], F.col(ID_COLUMNS[name]) + first)
        added.write.mode("overwrite").parquet(path)
        added = self.spark.read.parquet(path)
        return added if known is None else known.unionByName(added)

    def apply(self, rows: DataFrame, batch: int) -> None:
        shared_dir(self.spark)
        period = F.coalesce(F.date_format(utc_date(F.col("session_start")), self.period), F.lit(NO_START))
        columns = ["session_key", *DELIVERY_ORDER, "session_start", *S.SESSION_COLUMNS]
        incoming = current_sessions(landed_sessions(rows).select(*columns)).withColumn("period", period).checkpoint()
        periods = self._periods(batch - 1)
        held = self._stored("fact", periods)
        if held is None:
            changed, stale = incoming, None
        else:
            order = F.struct(*DELIVERY_ORDER)
            found = held.select("session_key", F.col("period").alias("old_period"), order.alias("old"))
            found = found.join(incoming.select("session_key", order.alias("new")), "session_key").checkpoint()
            stale = found.where("new > old").select("session_key", "old_period")
            changed = incoming.join(found.where("new <= old"), "session_key", "left_anti")
        natural = with_natural_keys(changed)
        dims = {name: bounded_broadcast(self._grow(name, natural, batch)) for name in DIMENSIONS}
        fact = fct_sessions(changed, dims, ["session_key", *DELIVERY_ORDER, "session_start", "period"])
        touched = {r[0] for r in changed.select("period").distinct().collect()}
        if stale is not None:
            touched |= {r[0] for r in stale.select("old_period").distinct().collect()}
        kept = self._stored("fact", {d: b for d, b in periods.items() if d in touched})
        if kept is not None:
            fact = kept.join(stale, "session_key", "left_anti").unionByName(fact)
        fact.hint("rebalance", "period").write.mode("overwrite").partitionBy("period").parquet(f"{self.state}/fact/batch={batch}")
        # The schema is given, as a batch may leave no row in any of its periods.
        written = self.spark.read.schema(fact.schema).parquet(f"{self.state}/fact/batch={batch}")
        self._write_totals(written, batch)
        now = {d: b for d, b in periods.items() if d not in touched} | {r[0]: batch for r in written.select("period").distinct().collect()}
        listed = self.spark.createDataFrame([*now.items()], "period string, held_by int")
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self.state}/periods/batch={batch}")
        self._write_marts(self._stored("totals", now), dims, batch)

    def _write_totals(self, fact: DataFrame, batch: int) -> None:
        """Store sessions, conversions and behaviour sums per period, dimension member and label."""
        measures = [m for v in BEHAVIOUR_MEASURES.values() for m in (F.sum(v).alias(f"sum_{v}"), F.count(v).alias(f"n_{v}"))]
        keys = {**{n: F.col(ID_COLUMNS[n]) for n in DIMENSIONS}, "label": F.col("converted").cast("long")}
        member = F.inline(F.array(*[F.struct(F.lit(n).alias("kind"), k.alias("member")) for n, k in keys.items()]))
        values = ["converted", *BEHAVIOUR_MEASURES.values()]
        totals = fact.select("period", *values, member).groupBy("period", "kind", "member").agg(
            F.count("*").alias("sessions"), F.sum("converted").alias("conversions"), *measures
        )
        totals.hint("rebalance", "period").write.mode("overwrite").partitionBy("period").parquet(f"{self.state}/totals/batch={batch}")

    def _write_marts(self, totals: DataFrame, dims: dict[str, DataFrame], batch: int) -> None:
        """Add up the totals of all periods into marts, behaviour means and the integrity report."""
        summed = ["sessions", "conversions", *[f"{p}_{v}" for v in BEHAVIOUR_MEASURES.values() for p in ("sum", "n")]]
        members = totals.groupBy("kind", "member").agg(*[F.sum(c).alias(c) for c in summed]).checkpoint()
        sums = [F.sum("sessions").alias("sessions"), F.sum("conversions").alias("conversions")]
        marts = members.where("kind = 'label'").agg(*sums).select(F.lit("all").alias("grouping"), "*")
        for grouping, (name, columns) in GROUPINGS.items():
            own = members.where(F.col("kind") == name).join(dims[name], F.col("member") == F.col(ID_COLUMNS[name]))
            marts = marts.unionByName(own.groupBy(*columns).agg(*sums).withColumn("grouping", F.lit(grouping)), True)
        rated = with_rate(marts.select("grouping", *MART_COLUMNS, "sessions", "conversions"))
        rated.coalesce(1).write.mode("overwrite").parquet(f"{self.state}/marts/batch={batch}")
        means = [safe_ratio(F.col(f"sum_{v}"), F.col(f"n_{v}")).alias(name) for name, v in BEHAVIOUR_MEASURES.items()]
        labels = members.where("kind = 'label'")
        labels.select(F.col("member").cast("int").alias("converted"), *means).coalesce(1).write.mode("overwrite").parquet(
            f"{self.state}/behaviour/batch={batch}"
        )
        label = F.col("kind") == "label"
        count = lambda where: F.coalesce(F.sum(F.when(where, F.col("sessions"))), F.lit(0))
        checks = members.agg(
            # Every session has one member, maybe NULL, in each dimension.
            F.abs(count(label) * len(DIMENSIONS) - count(~label)).alias("sessions_without_member"),
            count(~label & F.col("member").isNull()).alias("null_dimension_keys"),
            count(label & ~F.col("member").isin(0, 1)).alias("labels_outside_domain"),
        )
        checks = checks.unpivot([], checks.columns, "check_name", "violations")
        checks.withColumn("status", F.when(F.col("violations") == 0, "PASS").otherwise("FAIL")).coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{self.state}/integrity/batch={batch}")
