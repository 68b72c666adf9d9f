"""Rules where Spark's defaults would silently change the answer."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.sql import functions as F

from clickstar.functions.columns import coerce_flag, month_number, normalized_header, weekend_flag
from clickstar.plans import features as FT
from clickstar.plans import ingest, warehouse


def test_page_total_rounds_half_to_even(spark):
    df = spark.createDataFrame(
        [(1.0, 0.5, 1.0), (1.0, 0.5, 2.0), (0.2, 0.5, 2.0), (None, 1.0, 1.0), (0.0, 0.0, 0.0)],
        "administrative double, informational double, product_related double",
    ).withColumns({c: F.lit(1.0) for c in ("administrative_duration", "informational_duration",
                                            "product_related_duration")})
    got = ingest.session_measures(df).select("total_pageviews", "avg_duration_per_page").collect()
    assert [r[0] for r in got] == [2, 4, 3, None, 0]
    assert got[0][1] == pytest.approx(3.0 / 2.5)
    assert got[3][1] == 0.0 and got[4][1] == 0.0


def test_flags_accept_every_exporter_spelling(spark):
    texts = ["TRUE", "False", "true", " 1 ", "0", "2", "1.0", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(coerce_flag(F.col("t"), "weekend")).collect()]
    assert got == [1, 0, 1, 1, 0, 2, 1, None]


def test_unreadable_flag_text_fails_strict_loads(spark):
    df = spark.createDataFrame([("maybe",)], "t string")
    with pytest.raises(Exception):
        df.select(coerce_flag(F.col("t"), "revenue")).collect()
    assert df.select(coerce_flag(F.col("t"), "revenue", strict=False)).first()[0] is None


def test_month_lookup_is_exact(spark):
    labels = ["Jan", "June", "Jun", "nov", " Mar ", "Dec", None]
    df = spark.createDataFrame([(m,) for m in labels], "m string")
    got = [r[0] for r in df.select(month_number(F.col("m"))).collect()]
    assert got == [1, 6, None, None, None, 12, None]


def test_weekend_flag_is_true_only_for_one(spark):
    df = spark.createDataFrame([(1,), (0,), (2,), (None,)], "w int")
    assert [r[0] for r in df.select(weekend_flag(F.col("w"))).collect()] == [True, False, False, False]


def test_header_rule(spark):
    want = {
        "ProductRelated_Duration": "product_related_duration",
        "Product Related Duration": "product_related_duration",
        "productRelatedDuration": "product_related_duration",
        " Bounce Rates (%) ": "bounce_rates",
        "SessionKey": "session_key",
        " ": None,
    }
    df = spark.createDataFrame([(h,) for h in want], "h string")
    assert {r[0]: r[1] for r in df.select("h", normalized_header(F.col("h"))).collect()} == want


def test_date_ids_follow_alphabetical_months_nulls_last(spark):
    staged = spark.createDataFrame(
        [("Mar", 1), ("Feb", 0), ("Feb", 1), (None, 0), ("June", None)], "month string, weekend int"
    )
    got = warehouse.dim_date(staged).orderBy("date_id").collect()
    assert [(r["month_name"], r["is_weekend"]) for r in got] == [
        ("Feb", False), ("Feb", True), ("June", False), ("Mar", True), (None, False)
    ]
    assert [r["date_id"] for r in got] == [1, 2, 3, 4, 5]


def test_split_is_exact_per_class_and_ignores_partitioning(spark):
    # Made-up model rows: 37 positives and 163 negatives.
    rows = [(i, 1 if i % 200 < 37 else 0) for i in range(200)]
    df = spark.createDataFrame(rows, "session_id long, converted int")
    a = FT.stratified_split(df.repartition(1)).select("session_id", "converted", "is_test").toPandas()
    b = FT.stratified_split(df.repartition(9)).select("session_id", "converted", "is_test").toPandas()
    assert a["is_test"].sum() == math.ceil(0.2 * 200)
    tests = a[a["is_test"]].groupby("converted").size().to_dict()
    assert tests == {0: 33, 1: 7}
    assert sorted(a[a["is_test"]]["session_id"]) == sorted(b[b["is_test"]]["session_id"])


def _scored(spark, pairs):
    return spark.createDataFrame([("m", i, a, s) for i, (a, s) in enumerate(pairs)],
                                 "model string, session_id long, actual int, score double")
