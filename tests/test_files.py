"""File sources and sinks: exporter CSV in, mart CSV and metrics document out."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from clickstar.plans.ingest import star_from_folder
from clickstar.sources import exports, sinks
from clickstar.sources.exports import read_sessions_csv


def test_exporter_csv_columns_line_up_by_name(spark, scratch):
    # Made-up exporter files for the test: other column order, spelling and an extra column.
    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    files = {
        "a.csv": "SessionKey,Product Related Duration, Bounce Rates (%) ,pageValues,Month,Browser,Notes\ns1,12.5,0.02,0,June,2,x\n",
        "b.csv": "Month,browser,PageValues,BounceRates,ProductRelated_Duration,SessionKey\nMay,3,3.5,0.2,,s2\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    df = read_sessions_csv(spark, folder)
    assert dict(df.dtypes)["browser"] == "int" and dict(df.dtypes)["page_values"] == "double"
    columns = ["session_key", "product_related_duration", "bounce_rates", "page_values", "month", "browser", "revenue"]
    assert sorted(tuple(r) for r in df.select(columns).collect()) == [
        ("s1", 12.5, 0.02, 0.0, "June", 2, None), ("s2", None, 0.2, 3.5, "May", 3, None)
    ]


def test_only_header_lines_are_normalised(spark, scratch, monkeypatch):
    # Made-up exporter file for the test.
    with open(os.path.join(scratch, "a.csv"), "w") as f:
        f.write("Month,Browser\nMay,3\n")
    monkeypatch.setattr(exports, "normalized_header", lambda h: F.when(h != "May", F.lower(h)).otherwise(F.raise_error(F.lit("a data line"))))
    assert list(exports.header_groups(spark, scratch)) == [("month", "browser")]


def test_metrics_document_round_trip(spark, sf001, scratch):
    path = os.path.join(scratch, "metrics.json")
    empty = sinks.read_metrics(spark, path)
    assert empty.count() <= 1
    summary = spark.createDataFrame([(80, 20, 0.15)], "train_rows long, test_rows long, positive_rate double")
    sinks.write_metrics(sinks.metrics_document(summary), path)
    row = sinks.read_metrics(spark, path).first()
    assert (row["train_rows"], row["test_rows"], row["positive_rate"]) == (80, 20, 0.15)
