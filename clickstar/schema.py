"""Declarative description of the session data the warehouse works on."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten session measures, in staged order, all doubles.
MEASURES = [
    "administrative",
    "administrative_duration",
    "informational",
    "informational_duration",
    "product_related",
    "product_related_duration",
    "bounce_rates",
    "exit_rates",
    "page_values",
    "special_day",
]

# Category codes, all integers.
CODES = ["operating_systems", "browser", "region", "traffic_type"]

# The 18 staged session columns after session_id.
SESSION_COLUMNS = MEASURES + ["month"] + CODES + ["visitor_type", "weekend", "revenue"]

# Columns a landed export file must carry (by normalised header name).
REQUIRED_HEADER_COLUMNS = ["session_key", "session_start"] + SESSION_COLUMNS

# Three measures derived from the page counts and durations.
DERIVED_MEASURES = ["total_pageviews", "total_duration", "avg_duration_per_page"]

# The model's 13 numeric inputs, in vector order.
NUMERIC_FEATURES = MEASURES + DERIVED_MEASURES

# The model's 7 categorical inputs, in vector order.
CATEGORICAL_FEATURES = [
    "operating_systems",
    "browser",
    "region",
    "traffic_type",
    "visitor_type",
    "month_name",
    "is_weekend",
]

LABEL = "converted"

_RAW_MEASURES = [
    ("Administrative", T.DoubleType()),
    ("Administrative_Duration", T.DoubleType()),
    ("Informational", T.DoubleType()),
    ("Informational_Duration", T.DoubleType()),
    ("ProductRelated", T.DoubleType()),
    ("ProductRelated_Duration", T.DoubleType()),
    ("BounceRates", T.DoubleType()),
    ("ExitRates", T.DoubleType()),
    ("PageValues", T.DoubleType()),
    ("SpecialDay", T.DoubleType()),
    ("Month", T.StringType()),
    ("OperatingSystems", T.IntegerType()),
    ("Browser", T.IntegerType()),
    ("Region", T.IntegerType()),
    ("TrafficType", T.IntegerType()),
    ("VisitorType", T.StringType()),
    ("Weekend", T.StringType()),
]

# Column name of each landed column that is delivered under another name.
COLUMN_NAMES = {
    "SessionKey": "session_key",
    "SessionStart": "session_start",
    **dict(zip([name for name, _ in _RAW_MEASURES], SESSION_COLUMNS)),
    "Revenue": "revenue",
}


def _struct(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Landed export rows: one row per delivered CSV line, raw header names kept.
SESSION_EXPORTS_SCHEMA = _struct(
    [
        ("SessionKey", T.StringType()),
        ("export_file", T.StringType()),
        ("line_no", T.LongType()),
        ("exported_at", T.TimestampType()),
        ("SessionStart", T.TimestampType()),
    ]
    + _RAW_MEASURES
    + [("Revenue", T.StringType())]
)

# One row per export file, written by the exporter.
EXPORT_MANIFEST_SCHEMA = _struct(
    [
        ("export_file", T.StringType()),
        ("exported_at", T.TimestampType()),
        ("exporter", T.StringType()),
        ("header_line", T.StringType()),
        ("declared_rows", T.LongType()),
    ]
)

# New unlabeled sessions sent for scoring.
SCORING_SESSIONS_SCHEMA = _struct(
    [
        ("request_id", T.LongType()),
        ("SessionKey", T.StringType()),
        ("received_at", T.TimestampType()),
        ("SessionStart", T.TimestampType()),
    ]
    + _RAW_MEASURES
)

EVALUATION_ENTRY = T.StructType(
    [
        T.StructField("model", T.StringType(), True),
        T.StructField("roc_auc", T.DoubleType(), True),
        T.StructField("precision", T.DoubleType(), True),
        T.StructField("recall", T.DoubleType(), True),
        T.StructField("f1", T.DoubleType(), True),
    ]
)

# The stored model-metrics document.
METRICS_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("document", T.StringType(), True),
        T.StructField("train_rows", T.LongType(), True),
        T.StructField("test_rows", T.LongType(), True),
        T.StructField("positive_rate", T.DoubleType(), True),
        T.StructField("evaluation", T.ArrayType(EVALUATION_ENTRY, True), True),
    ]
)
