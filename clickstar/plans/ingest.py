"""From landed export rows to the raw session table and staged sessions.

Load order is (exported_at, export_file, line_no). Session ids are positions
in that order, 1..N without gaps, computed with the distributed position
operator so no task ever holds more than one range of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar import schema as S
from clickstar.functions.columns import (
    coerce_flag,
    missing_as_null,
    month_number,
    normalized_header,
)
from clickstar.operators.positions import with_positions
from clickstar.sources.exports import normalize_columns, read_session_exports, table_path

LOAD_ORDER = ["exported_at", "export_file", "line_no"]

RAW_COLUMNS = (
    ["session_id", "session_key", "export_file", "line_no", "exported_at", "session_start"]
    + S.SESSION_COLUMNS
)


def landed_sessions(exports: DataFrame, strict_flags: bool = True) -> DataFrame:
    """Normalise names, coerce the two flags, and null the ``NA`` text.

    Measures and codes keep their delivered values; unreadable flag text
    fails the job when ``strict_flags``.
    """
    df = normalize_columns(exports)
    return df.withColumns(
        {
            "weekend": coerce_flag(F.col("weekend"), "weekend", strict_flags),
            "revenue": coerce_flag(F.col("revenue"), "revenue", strict_flags),
            "month": missing_as_null(F.col("month")),
            "visitor_type": missing_as_null(F.col("visitor_type")),
        }
    )


def assign_session_ids(landed: DataFrame) -> DataFrame:
    """Prepend ``session_id``: the row's position in load order.

    Exact repeats are kept and numbered consecutively; a scan-order
    tiebreaker spreads even a huge group of repeats over many tasks.
    """
    numbered = with_positions(landed, LOAD_ORDER, "session_id", split_ties=True)
    return numbered.select("session_id", *landed.columns)


def raw_sessions(exports: DataFrame) -> DataFrame:
    """The raw session table: ids, delivery columns and every session column."""
    return assign_session_ids(landed_sessions(exports)).select(*RAW_COLUMNS)


def stage_sessions(landed: DataFrame, with_ids: bool = True) -> DataFrame:
    """Typed staged sessions: optional ``session_id`` and the 18 columns.

    Nothing is filtered or deduplicated. Jobs that only aggregate skip the
    ids, and with them the range shuffle that numbering needs.
    """
    if with_ids:
        # Numbering sorts and stores its rows, so they carry only what is needed.
        slim = landed.select(*LOAD_ORDER, *S.SESSION_COLUMNS)
        return assign_session_ids(slim).select("session_id", *S.SESSION_COLUMNS)
    return landed.select(*S.SESSION_COLUMNS)


def staged_from_folder(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Stage the ``session_exports`` table found in ``folder``."""
    exports = read_session_exports(spark, table_path(folder, "session_exports"))
    return stage_sessions(landed_sessions(exports), with_ids)


def star_from_folder(spark: SparkSession, folder: str, with_ids: bool = True):
    """A star over the landed sessions in ``folder``.

    With ids, the fact is built from the numbered rows while the dimensions
    read their key columns from the plain staged scan.
    """
    from clickstar.plans.warehouse import Star

    staged = staged_from_folder(spark, folder, with_ids)
    return Star(staged, staged_from_folder(spark, folder, False) if with_ids else None)


def session_measures(staged: DataFrame) -> DataFrame:
    """Add total page views, total duration and mean duration per page.

    Page views are rounded half to even after adding the unrounded counts;
    the mean divides by the unrounded count and is 0 when that is not
    positive (or NULL).
    """
    pages = F.col("administrative") + F.col("informational") + F.col("product_related")
    duration = (
        F.col("administrative_duration") + F.col("informational_duration")
    ) + F.col("product_related_duration")
    return staged.withColumns(
        {
            "total_pageviews": F.bround(pages, 0).cast("int"),
            "total_duration": duration,
            "avg_duration_per_page": F.when(pages > 0, duration / pages).otherwise(F.lit(0.0)),
        }
    )


def month_numbers(staged: DataFrame) -> DataFrame:
    """Each distinct staged month label (NULL included) with its number."""
    return staged.select("month").distinct().select("month", month_number(F.col("month")).alias("month_num"))


def coerced_flags(exports: DataFrame) -> DataFrame:
    """Coerced weekend and revenue per distinct delivered line."""
    lines = exports.dropDuplicates(["export_file", "line_no"])
    return lines.select(
        "export_file",
        "line_no",
        coerce_flag(F.col("Weekend"), "weekend").alias("weekend"),
        coerce_flag(F.col("Revenue"), "revenue").alias("revenue"),
    )


def header_names(manifest: DataFrame) -> DataFrame:
    """One row per header position of each manifest entry, with its normal form."""
    pieces = manifest.select(
        "export_file", F.posexplode(F.split(F.col("header_line"), ",", -1)).alias("pos", "raw_header")
    )
    return pieces.select(
        "export_file",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_header",
        normalized_header(F.col("raw_header")).alias("normalized"),
    )
