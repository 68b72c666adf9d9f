"""Restartable incremental loads: export files applied batch by batch.

``FileBatches`` is the common part; ``IncrementalSessionLoad`` keeps a
current-sessions table. State lives in one folder:

- ``applied/batch=<n>``: the export files applied by batch ``n``; writing it
  is the batch's commit.
- ``current/batch=<n>``: the current-sessions table after batch ``n``.
- ``quarantine/batch=<n>``: delivered rows of batch ``n`` without a key.

A batch takes the next pending files in (exported_at, export_file) order,
merges their rows into the previous version by session key (latest delivery
wins) and commits. Every write of a batch overwrites that batch's own
folders, so a batch interrupted before its commit is simply redone, and a
restart resumes after the last committed batch. Because "latest delivery"
is an associative merge, the final table does not depend on how files are
grouped into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.plans.deliveries import latest_deliveries
from clickstar.plans.ingest import landed_sessions

CURRENT_COLUMNS = ["session_key", "export_file", "line_no", "exported_at", "revenue", "page_values"]


class FileBatches:
    """Apply landed export files batch by batch; ``apply`` says what a batch does."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state = state_dir.rstrip("/")

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.state}/{name}")
        except Exception as err:  # nothing written yet
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def last_batch(self) -> int:
        """The last committed batch number, 0 when none."""
        applied = self._read("applied")
        if applied is None:
            return 0
        value = applied.agg(F.max("batch")).first()[0]
        return int(value or 0)

    def apply(self, rows: DataFrame, batch: int) -> None:
        """Bring the stored tables up to date with a batch's delivered rows.

        It may run again for the same batch after a stop, so it must replace
        what it wrote before and only build on earlier batches.
        """
        raise NotImplementedError

    def pending_files(self, exports: DataFrame) -> DataFrame:
        """Landed files not yet applied, in application order."""
        files = exports.select("export_file", "exported_at").distinct()
        applied = self._read("applied")
        if applied is not None:
            files = files.join(applied.select("export_file"), "export_file", "left_anti")
        return files.orderBy("exported_at", "export_file")

    def run_batch(self, exports: DataFrame, files_per_batch: int | None = None) -> bool:
        """Apply the next pending files; False when nothing was pending.

        The batch's file list is written to ``planned/batch=<n>`` first and
        read back, so the rows merged and the files logged as applied come
        from one fixed list, however many files are pending; no file list is
        gathered on the driver.
        """
        pending = self.pending_files(exports)
        chosen = pending.limit(files_per_batch) if files_per_batch else pending
        batch = self.last_batch() + 1
        plan_path = f"{self.state}/planned/batch={batch}"
        chosen.select("export_file", "exported_at").write.mode("overwrite").parquet(plan_path)
        planned = self.spark.read.parquet(plan_path)
        if planned.isEmpty():
            return False
        rows = exports.join(planned.select("export_file"), "export_file", "left_semi")
        self.apply(rows, batch)
        planned.select("export_file", F.lit(batch).alias("batch"), "exported_at").write.mode(
            "overwrite"
        ).parquet(f"{self.state}/applied/batch={batch}")
        return True

    def run(self, exports: DataFrame, files_per_batch: int | None = None, max_batches: int | None = None) -> int:
        """Apply pending files until none remain (or ``max_batches`` ran); returns the batches run."""
        done = 0
        while (max_batches is None or done < max_batches) and self.run_batch(exports, files_per_batch):
            done += 1
        return done


class IncrementalSessionLoad(FileBatches):
    """Apply landed export files to a current-sessions table, batch by batch."""

    def current(self) -> DataFrame | None:
        """The current-sessions table as of the last committed batch."""
        last = self.last_batch()
        if last == 0:
            return None
        return self.spark.read.parquet(f"{self.state}/current/batch={last}")

    def apply(self, rows: DataFrame, batch: int) -> None:
        landed = landed_sessions(rows)
        landed.where(F.col("session_key").isNull()).write.mode("overwrite").parquet(
            f"{self.state}/quarantine/batch={batch}"
        )
        incoming = landed.where(F.col("session_key").isNotNull()).select(*CURRENT_COLUMNS)
        previous = self.current()
        merged_input = incoming if previous is None else previous.select(*CURRENT_COLUMNS).unionByName(incoming)
        merged = latest_deliveries(merged_input).select(*CURRENT_COLUMNS)
        merged.write.mode("overwrite").parquet(f"{self.state}/current/batch={batch}")

    def run(self, exports: DataFrame, files_per_batch: int | None = None,
            max_batches: int | None = None) -> DataFrame | None:
        """Apply pending files and return the table."""
        super().run(exports, files_per_batch, max_batches)
        return self.current()
