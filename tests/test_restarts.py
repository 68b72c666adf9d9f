"""Jobs that write state give the same result when rerun or restarted."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clickstar.plans.incremental import CURRENT_COLUMNS, IncrementalSessionLoad
from clickstar.sources.exports import read_session_exports, table_path


def _rows(df):
    return sorted(tuple(r) for r in df.select(*CURRENT_COLUMNS).collect())


def test_incremental_load_in_batches_equals_one_load_and_reruns_do_nothing(spark, sf001, scratch):
    exports = read_session_exports(spark, table_path(sf001, "session_exports"))
    at_once = IncrementalSessionLoad(spark, os.path.join(scratch, "once")).run(exports)
    batched_loader = IncrementalSessionLoad(spark, os.path.join(scratch, "batched"))
    # Stop after two small batches, as if the job were interrupted, then resume.
    batched_loader.run(exports, files_per_batch=5, max_batches=2)
    assert batched_loader.last_batch() == 2
    batched = batched_loader.run(exports, files_per_batch=7)
    assert _rows(batched) == _rows(at_once)
    assert batched_loader.run_batch(exports) is False
    assert _rows(batched_loader.current()) == _rows(at_once)
    keys = batched.groupBy("session_key").count().where(F.col("count") > 1).count()
    assert keys == 0
