"""The star schema, marts and checks on a few hand-worked sessions, made up for the test."""

from __future__ import annotations

import datetime as dt

from clickstar import queries as q
from clickstar import schema as S


def _land(spark, folder: str, file: str, rows: list[dict], mode: str = "overwrite") -> None:
    base = dict.fromkeys(S.SESSION_EXPORTS_SCHEMA.names) | {
        "export_file": file, "exported_at": dt.datetime(2025, 3, 1), "Month": "Mar", "OperatingSystems": 1, "Browser": 1,
        "Region": 1, "TrafficType": 1, "VisitorType": "Returning_Visitor", "Weekend": "FALSE", "Revenue": "0",
        "Administrative": 1.0, "Informational": 0.0, "ProductRelated": 3.0, "Administrative_Duration": 2.0,
        "Informational_Duration": 0.0, "ProductRelated_Duration": 6.0, "BounceRates": 0.1, "ExitRates": 0.1, "PageValues": 0.0,
    }
    made = [tuple((base | row | {"line_no": i}).values()) for i, row in enumerate(rows, 1)]
    spark.createDataFrame(made, S.SESSION_EXPORTS_SCHEMA).write.mode(mode).parquet(f"{folder}/session_exports.parquet")


ROWS = [
    {"Revenue": "TRUE"},
    {"VisitorType": "New_Visitor", "Weekend": "1", "Month": "June"},
    {"VisitorType": None, "Revenue": "2"},
    {"Month": "NA", "Browser": None, "Revenue": None},
]


def test_sessions_that_land_later_reach_the_marts(spark, scratch):
    _land(spark, scratch, "a.csv", ROWS)
    assert sum(r.sessions for r in q.mart_conversion_by_visitor(spark, scratch).collect()) == 3
    _land(spark, scratch, "b.csv", [{"VisitorType": "Partner"}] * 5, "append")
    marts = {r.visitor_type: r.sessions for r in q.mart_conversion_by_visitor(spark, scratch).collect()}
    assert marts == {"Returning_Visitor": 2, "New_Visitor": 1, "Partner": 5}
