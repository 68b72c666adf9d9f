"""Readers for the landed tables, always with a declared schema.

A declared schema keeps column types fixed whatever a file happens to hold,
avoids a schema-inference pass over the data, and lets Catalyst prune columns
and push filters into the Parquet scan.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar import schema as S
from clickstar.functions.columns import normalized_header


def table_path(folder: str, name: str) -> str:
    """Location of a landed table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_session_exports(spark: SparkSession, path: str) -> DataFrame:
    """Landed export rows, one per delivered CSV line, raw header names."""
    return spark.read.schema(S.SESSION_EXPORTS_SCHEMA).parquet(path)


def read_export_manifest(spark: SparkSession, path: str) -> DataFrame:
    """One row per export file, as written by the exporter."""
    return spark.read.schema(S.EXPORT_MANIFEST_SCHEMA).parquet(path)


def read_scoring_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Unlabeled sessions sent for scoring."""
    return spark.read.schema(S.SCORING_SESSIONS_SCHEMA).parquet(path)


def read_session_visitors(spark: SparkSession, path: str) -> DataFrame:
    """The visitor behind each session key."""
    return spark.read.schema("SessionKey string, visitor_key long").parquet(path)


def read_scoring_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Purchase outcomes of scoring requests, as flag text."""
    return spark.read.schema("request_id long, known_at timestamp, Revenue string").parquet(path)


def read_prior_metrics(spark: SparkSession, path: str) -> DataFrame:
    """The stored model-metrics document as one row."""
    return spark.read.schema(S.METRICS_DOCUMENT_SCHEMA).parquet(path)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename landed columns to their column names; other columns keep theirs."""
    return df.toDF(*[S.COLUMN_NAMES.get(c, c) for c in df.columns])


def header_groups(spark: SparkSession, path: str) -> dict[tuple[str | None, ...], list[str]]:
    """The CSV files under ``path`` by their normalised header; exporters share few headers."""
    lines = spark.read.text(path).select(
        "_metadata.file_path", "_metadata.file_block_start", "value", F.monotonically_increasing_id().alias("place")
    )
    first = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "place").alias("header"))
    # Only headers are taken apart, not every line.
    names = F.transform(F.split("header", ",", -1), lambda h: normalized_header(h))
    grouped = first.groupBy(names.alias("names")).agg(F.collect_set("file_path").alias("files")).collect()
    # Spark reports paths percent-encoded.
    return {tuple(r["names"]): sorted(map(unquote, r["files"])) for r in grouped}


def _exactly(path: str) -> str:
    """``path`` with characters that Spark takes for a pattern marked as plain ones."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def header_fault(names: tuple[str | None, ...]) -> str | None:
    """Why a file with this header cannot be loaded, or None if it can."""
    missing = sorted(set(S.REQUIRED_HEADER_COLUMNS) - set(names))
    repeated = sorted(n for n in S.REQUIRED_HEADER_COLUMNS if names.count(n) > 1)
    faults = [f"{what} {', '.join(which)}" for what, which in (("lacks", missing), ("repeats", repeated)) if which]
    return "; ".join(faults) or None


def _typed(text: Column, kind: T.DataType) -> Column:
    """CSV text as a value of ``kind``; empty text is NULL, unreadable text fails the read."""
    text = F.nullif(text, F.lit(""))
    if isinstance(kind, T.StringType):
        return text
    value = text.try_cast(kind)
    unreadable = F.raise_error(F.concat(F.lit(f"not a {kind.simpleString()}: "), text)).cast(kind)
    return F.when(text.isNotNull() & value.isNull(), unreadable).otherwise(value)


def read_grouped_csv(spark: SparkSession, groups: dict[tuple[str | None, ...], list[str]]) -> DataFrame:
    """Session rows of CSV files grouped by header, with the name of each row's file as ``export_file``."""
    kinds = {S.COLUMN_NAMES[f.name]: f.dataType for f in S.SESSION_EXPORTS_SCHEMA if f.name in S.COLUMN_NAMES}
    found = spark.createDataFrame([], T.StructType([T.StructField("export_file", T.StringType())] + [T.StructField(n, k) for n, k in kinds.items()]))
    for names, files in groups.items():
        columns = [f"_{i}" for i in range(len(names))]
        reader = spark.read.schema(", ".join(f"{c} string" for c in columns)).option("header", True).option("mode", "FAILFAST")
        # Quoted text may hold quotes, written twice, and line breaks.
        rows = reader.option("multiLine", True).option("escape", '"').csv([*map(_exactly, files)])
        found = found.unionByName(rows.select(F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("export_file"), *[
            _typed(F.col(columns[names.index(n)]) if n in names else F.lit(None).cast("string"), kind).alias(n)
            for n, kind in kinds.items()
        ]))
    return found


def read_sessions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exporter CSV files (a file, folder or glob) into typed session columns.

    Columns are matched by header name file by file, so order and spelling may
    differ between files. A column that a file lacks is NULL, one that it
    carries twice counts once, and unknown ones are left out. Text that does not
    fit a column's type fails the read.
    """
    return read_grouped_csv(spark, header_groups(spark, path))
