"""Column expressions shared by the jobs.

Every function here returns a ``Column`` built from Spark built-ins, so it
runs inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month labels the warehouse accepts, with their month numbers. Matching is
# exact and case-sensitive; June is the only label longer than three letters.
MONTH_NUMBERS = {
    "Jan": 1,
    "Feb": 2,
    "Mar": 3,
    "Apr": 4,
    "May": 5,
    "June": 6,
    "Jul": 7,
    "Aug": 8,
    "Sep": 9,
    "Oct": 10,
    "Nov": 11,
    "Dec": 12,
}

RETURNING_VISITOR = "Returning_Visitor"
NEW_VISITOR = "New_Visitor"

# Text that stands for a missing month or visitor type in the exports.
MISSING_TEXT = "NA"

_NON_ALNUM_RUN = r"[^A-Za-z0-9]+"
_CASE_BOUNDARY = r"([a-z0-9])([A-Z])"
_DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def normalized_header(col: Column) -> Column:
    """A delivered header name as a column name; an empty result is NULL.

    Characters other than ASCII letters and digits separate words, and so does
    a capital after a lowercase letter or digit; words are lowercased and
    joined by ``_``.
    """
    text = F.regexp_replace(col, _NON_ALNUM_RUN, "_")
    text = F.regexp_replace(text, _CASE_BOUNDARY, "$1_$2")
    text = F.regexp_replace(F.lower(text), r"^_+|_+$", "")
    return F.when(text != "", text)


def _strip_space(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def flag_is_readable(col: Column) -> Column:
    """True when flag text is NULL, a boolean word or a decimal number."""
    text = _strip_space(col)
    return (
        col.isNull()
        | F.lower(text).isin("true", "false")
        | text.rlike(_DECIMAL_TEXT)
    )


def coerce_flag(col: Column, name: str = "flag", strict: bool = True) -> Column:
    """Turn exporter flag text into an integer.

    ``true``/``false`` in any case give 1/0; a decimal number is rounded half
    to even; NULL stays NULL. Any other text fails the job when ``strict``,
    and gives NULL otherwise.
    """
    text = _strip_space(col)
    lowered = F.lower(text)
    value = (
        F.when(lowered == "true", F.lit(1))
        .when(lowered == "false", F.lit(0))
        .when(text.rlike(_DECIMAL_TEXT), F.bround(text.cast("double"), 0).cast("int"))
    )
    if not strict:
        return value
    return F.when(col.isNull(), F.lit(None).cast("int")).otherwise(
        F.coalesce(
            value,
            F.raise_error(F.concat(F.lit(f"unreadable {name} flag text: "), col)).cast("int"),
        )
    )


def missing_as_null(col: Column) -> Column:
    """The exporters' ``NA`` text becomes NULL; everything else is kept as is."""
    return F.when(col != F.lit(MISSING_TEXT), col)


def month_number(col: Column) -> Column:
    """Exact lookup of the twelve accepted month labels; others give NULL."""
    pairs = []
    for label, number in MONTH_NUMBERS.items():
        pairs += [F.lit(label), F.lit(number)]
    return F.try_element_at(F.create_map(*pairs), col)


def weekend_flag(col: Column) -> Column:
    """True only when the coerced weekend flag equals 1; NULL gives false."""
    return col.eqNullSafe(1)


def returning_flag(col: Column) -> Column:
    """True only for the exact text ``Returning_Visitor``."""
    return col.eqNullSafe(RETURNING_VISITOR)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Floating-point ratio that is NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Ratio that is 0 when undefined, as classification metrics require."""
    return F.coalesce(safe_ratio(numerator, denominator), F.lit(0.0))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def local_micros(time: str) -> Column:
    """Microseconds since 1970 of a timestamp without time zone, whatever the session's zone."""
    seconds = F.unix_date(F.to_date(time)).cast("long") * 86_400 + F.hour(time) * 3_600 + F.minute(time) * 60
    return ((seconds.cast("decimal(20,6)") + F.expr(f"extract(SECOND FROM {time})")) * 1_000_000).cast("long")
