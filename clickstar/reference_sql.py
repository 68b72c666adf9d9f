"""Reference SQL for the queries in ``clickstar.queries``.

Each constant states, in plain SQL over the landed tables registered as
views (``session_exports``, ``export_manifest``, ``scoring_sessions``,
``prior_metrics``), what the query of the same name returns. The SQL is
written for DuckDB and is used by the tests as an independent statement of
the expected rows; it is not how the jobs run.
"""

from __future__ import annotations


def _flag(col: str) -> str:
    text = f"trim({col})"
    return (
        f"CASE WHEN lower({text}) = 'true' THEN 1 WHEN lower({text}) = 'false' THEN 0 "
        f"WHEN regexp_full_match({text}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"THEN CAST(round_even(CAST({text} AS DOUBLE), 0) AS INTEGER) END"
    )


# Delivered rows with normalised names, coerced flags and 'NA' as NULL.
LANDED_CTE = f"""
landed AS (
  SELECT
    SessionKey AS session_key, export_file, line_no, exported_at, SessionStart AS session_start,
    Administrative AS administrative, Administrative_Duration AS administrative_duration,
    Informational AS informational, Informational_Duration AS informational_duration,
    ProductRelated AS product_related, ProductRelated_Duration AS product_related_duration,
    BounceRates AS bounce_rates, ExitRates AS exit_rates, PageValues AS page_values,
    SpecialDay AS special_day,
    CASE WHEN Month = 'NA' THEN NULL ELSE Month END AS month,
    OperatingSystems AS operating_systems, Browser AS browser, Region AS region,
    TrafficType AS traffic_type,
    CASE WHEN VisitorType = 'NA' THEN NULL ELSE VisitorType END AS visitor_type,
    {_flag('Weekend')} AS weekend,
    {_flag('Revenue')} AS revenue
  FROM session_exports
)"""

SESSION_COLUMNS = """administrative, administrative_duration, informational, informational_duration,
    product_related, product_related_duration, bounce_rates, exit_rates, page_values, special_day,
    month, operating_systems, browser, region, traffic_type, visitor_type, weekend, revenue"""

STAGED_CTE = f"""{LANDED_CTE},
staged AS (
  SELECT row_number() OVER (ORDER BY exported_at, export_file, line_no) AS session_id,
    {SESSION_COLUMNS}
  FROM landed
)"""


def _month_num(col: str) -> str:
    return f"""CASE {col} WHEN 'Jan' THEN 1 WHEN 'Feb' THEN 2 WHEN 'Mar' THEN 3 WHEN 'Apr' THEN 4
    WHEN 'May' THEN 5 WHEN 'June' THEN 6 WHEN 'Jul' THEN 7 WHEN 'Aug' THEN 8 WHEN 'Sep' THEN 9
    WHEN 'Oct' THEN 10 WHEN 'Nov' THEN 11 WHEN 'Dec' THEN 12 END"""


def _with(cte: str, body: str) -> str:
    return f"WITH {cte.strip()}\n{body.strip()}\n"


LOAD_RAW_SESSIONS = _with(
    LANDED_CTE,
    f"""SELECT row_number() OVER (ORDER BY exported_at, export_file, line_no) AS session_id,
  session_key, export_file, line_no, exported_at, session_start, {SESSION_COLUMNS}
FROM landed""",
)

ASSIGN_SESSION_IDS = _with(
    LANDED_CTE,
    """SELECT row_number() OVER (ORDER BY exported_at, export_file, line_no) AS session_id,
  export_file, line_no FROM landed""",
)

STAGE_SESSIONS = _with(STAGED_CTE, "SELECT * FROM staged")

COERCE_FLAGS = _with(
    LANDED_CTE,
    "SELECT DISTINCT export_file, line_no, weekend, revenue FROM landed",
)

NORMALIZE_HEADERS = """
WITH parts AS (SELECT export_file, string_split(header_line, ',') AS p FROM export_manifest),
idx AS (SELECT export_file, p, unnest(range(1, len(p) + 1)) AS i FROM parts),
pieces AS (SELECT export_file, i AS position, p[i] AS raw_header FROM idx),
normal AS (
  SELECT export_file, CAST(position AS INTEGER) AS position, raw_header,
    trim(lower(regexp_replace(regexp_replace(raw_header, '[^A-Za-z0-9]+', '_', 'g'),
      '([a-z0-9])([A-Z])', '\\1_\\2', 'g')), '_') AS n
  FROM pieces
)
SELECT export_file, position, raw_header, CASE WHEN n = '' THEN NULL ELSE n END AS normalized FROM normal
"""

MONTH_NUMBER = _with(
    STAGED_CTE,
    f"SELECT month, CAST({_month_num('month')} AS INTEGER) AS month_num FROM (SELECT DISTINCT month FROM staged)",
)

VALIDATE_EXPORT_FILES = f"""
WITH names AS (
  SELECT export_file, n FROM (
    SELECT export_file, trim(lower(regexp_replace(regexp_replace(unnest(string_split(header_line, ',')),
      '[^A-Za-z0-9]+', '_', 'g'), '([a-z0-9])([A-Z])', '\\1_\\2', 'g')), '_') AS n
    FROM export_manifest)
),
required(r) AS (VALUES {", ".join(f"('{c}')" for c in [
    "session_key", "session_start", "administrative", "administrative_duration", "informational",
    "informational_duration", "product_related", "product_related_duration", "bounce_rates",
    "exit_rates", "page_values", "special_day", "month", "operating_systems", "browser", "region",
    "traffic_type", "visitor_type", "weekend", "revenue"])}),
per_file AS (
  SELECT m.export_file, m.declared_rows,
    (SELECT list(r ORDER BY r) FROM required WHERE r NOT IN (SELECT n FROM names x WHERE x.export_file = m.export_file AND n IS NOT NULL)) AS missing,
    (SELECT count(*) FROM (SELECT n FROM names x WHERE x.export_file = m.export_file AND n IN (SELECT r FROM required) GROUP BY n HAVING count(*) > 1)) AS dup
  FROM export_manifest m
),
delivered AS (
  SELECT export_file, count(DISTINCT line_no) AS delivered_rows, count(*) - count(DISTINCT line_no) AS repeated_lines
  FROM session_exports GROUP BY export_file
)
SELECT coalesce(p.export_file, d.export_file) AS export_file, p.export_file IS NOT NULL AS in_manifest,
  p.declared_rows, coalesce(d.delivered_rows, 0) AS delivered_rows, coalesce(d.repeated_lines, 0) AS repeated_lines,
  coalesce(p.export_file IS NOT NULL AND len(coalesce(p.missing, [])) = 0 AND p.dup = 0, false) AS header_ok,
  CASE WHEN p.export_file IS NOT NULL THEN coalesce(p.missing, []::VARCHAR[]) END AS missing_columns,
  CASE WHEN p.export_file IS NOT NULL AND len(coalesce(p.missing, [])) = 0 AND p.dup = 0
    AND p.declared_rows = coalesce(d.delivered_rows, 0) THEN 'PASS' ELSE 'FAIL' END AS status
FROM per_file p FULL JOIN delivered d ON p.export_file = d.export_file
"""

_READABLE = "({c} IS NULL OR lower(trim({c})) IN ('true', 'false') OR regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))"

QUARANTINE_BAD_ROWS = f"""
WITH lines AS (SELECT DISTINCT ON (export_file, line_no) * FROM session_exports),
r AS (
  SELECT export_file, line_no, list_filter([
    CASE WHEN NOT ({_READABLE.format(c='Weekend')} AND {_READABLE.format(c='Revenue')}) THEN 'bad_flag_text' END,
    CASE WHEN ({_flag('Revenue')}) NOT IN (0, 1) THEN 'label_out_of_domain' END,
    CASE WHEN SessionKey IS NULL THEN 'missing_session_key' END,
    CASE WHEN Month IS NULL OR Month = 'NA' OR VisitorType IS NULL OR VisitorType = 'NA' OR OperatingSystems IS NULL
      OR Browser IS NULL OR Region IS NULL OR TrafficType IS NULL THEN 'null_dimension_key' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM lines
)
SELECT export_file, line_no, reasons FROM r WHERE len(reasons) > 0
"""

_CONTENT = """struct_pack(s := SessionStart, a := Administrative, ad := Administrative_Duration, i := Informational,
  id := Informational_Duration, p := ProductRelated, pd := ProductRelated_Duration, b := BounceRates,
  e := ExitRates, v := PageValues, sd := SpecialDay, m := Month, os := OperatingSystems, br := Browser,
  rg := Region, tt := TrafficType, vt := VisitorType, w := {w}, rv := {r})""".format(
    w=_flag("Weekend"), r=_flag("Revenue")
)

DEDUPE_SESSIONS = f"""
SELECT SessionKey AS session_key, count(DISTINCT (export_file, line_no)) AS deliveries,
  count(DISTINCT {_CONTENT}) AS versions, min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at
FROM session_exports WHERE SessionKey IS NOT NULL GROUP BY SessionKey
"""

INCREMENTAL_SESSION_LOAD = f"""
SELECT SessionKey AS session_key, export_file, line_no, exported_at, {_flag('Revenue')} AS revenue,
  PageValues AS page_values
FROM session_exports WHERE SessionKey IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY SessionKey ORDER BY exported_at DESC, export_file DESC, line_no DESC) = 1
"""

UPDATE_WAREHOUSE = _with(
    LANDED_CTE,
    """, s AS (
  SELECT * FROM landed WHERE session_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_key ORDER BY exported_at DESC, export_file DESC, line_no DESC) = 1
)
SELECT CASE WHEN GROUPING(month) = 0 THEN 'month' WHEN GROUPING(visitor_type) = 0 THEN 'visitor'
    WHEN GROUPING(traffic_type) = 0 THEN 'traffic' WHEN GROUPING(browser) = 0 THEN 'device' ELSE 'all' END AS grouping,
  month AS month_name, visitor_type, traffic_type, browser, operating_systems, count(*) AS sessions,
  CAST(sum(revenue) AS BIGINT) AS conversions, CAST(sum(revenue) AS DOUBLE) / count(*) AS conversion_rate
FROM s GROUP BY GROUPING SETS ((month), (visitor_type), (traffic_type), (browser, operating_systems), ())
HAVING NOT (GROUPING(month) = 0 AND month IS NULL OR GROUPING(visitor_type) = 0 AND visitor_type IS NULL
  OR GROUPING(traffic_type) = 0 AND traffic_type IS NULL
  OR GROUPING(browser) = 0 AND (browser IS NULL OR operating_systems IS NULL))""",
)

SESSION_UPSERT_CHANGES = f"""
WITH per_file AS (
  SELECT SessionKey AS k, export_file, exported_at, {_CONTENT} AS content
  FROM session_exports WHERE SessionKey IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY SessionKey, export_file ORDER BY line_no DESC) = 1
),
h AS (
  SELECT export_file, exported_at,
    row_number() OVER (PARTITION BY k ORDER BY exported_at, export_file) = 1 AS first,
    lag(content) OVER (PARTITION BY k ORDER BY exported_at, export_file) AS prev, content
  FROM per_file
)
SELECT export_file, exported_at, count(*) FILTER (WHERE first) AS inserted,
  count(*) FILTER (WHERE NOT first AND prev IS DISTINCT FROM content) AS updated,
  count(*) FILTER (WHERE NOT first AND prev IS NOT DISTINCT FROM content) AS unchanged
FROM h GROUP BY export_file, exported_at
"""

LATE_ARRIVAL_PROFILE = """
WITH lines AS (SELECT DISTINCT ON (export_file, line_no) * FROM session_exports WHERE SessionStart IS NOT NULL),
c AS (
  SELECT CAST(floor((epoch_us(exported_at) - epoch_us(SessionStart)) / 86400000000.0) AS BIGINT) AS lag_days,
    count(*) AS sessions
  FROM lines GROUP BY 1
)
SELECT lag_days, sessions, CAST(sessions AS DOUBLE) / sum(sessions) OVER () AS share FROM c
"""

CONVERSION_BY_EXPORT_DAY = f"""
WITH r AS (SELECT CAST(timezone('UTC', exported_at) AS DATE) AS export_date, {_flag('Revenue')} AS revenue FROM session_exports)
SELECT export_date, count(*) AS rows, count(*) FILTER (WHERE revenue IN (0, 1)) AS labeled,
  count(*) FILTER (WHERE revenue = 1) AS conversions,
  CAST(count(*) FILTER (WHERE revenue = 1) AS DOUBLE) / nullif(count(*) FILTER (WHERE revenue IN (0, 1)), 0) AS conversion_rate
FROM r GROUP BY export_date
"""

STREAM_SESSION_INGEST = _with(
    LANDED_CTE,
    """SELECT DISTINCT export_file, line_no, exported_at, session_key, session_start, page_values, month,
  traffic_type, weekend, revenue FROM landed""",
)

STREAM_CONVERSION_BY_MONTH = _with(
    LANDED_CTE,
    """SELECT month AS month_name, count(*) AS sessions, CAST(sum(revenue) AS BIGINT) AS conversions,
  CAST(sum(revenue) AS DOUBLE) / count(*) AS conversion_rate
FROM (SELECT DISTINCT ON (export_file, line_no) * FROM landed) WHERE month IS NOT NULL GROUP BY month""",
)

STREAM_DAILY_SESSIONS = _with(
    LANDED_CTE,
    """SELECT CAST(timezone('UTC', session_start) AS DATE) AS session_date, count(*) AS sessions,
  count(*) FILTER (WHERE revenue = 1) AS conversions
FROM (SELECT DISTINCT ON (export_file, line_no) * FROM landed) WHERE session_start IS NOT NULL GROUP BY 1""",
)


def by_query() -> dict[str, str]:
    """Reference SQL keyed by query name (lower-case constant names)."""
    return {
        name.lower(): value
        for name, value in globals().items()
        if name.isupper() and isinstance(value, str) and not name.endswith("_CTE")
        and not name.startswith("_")
        and name != "SESSION_COLUMNS"
    }
