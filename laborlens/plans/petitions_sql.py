"""DuckDB statements of the petition queries, as independent checks.

Each constant is one SELECT over tables registered as views under their own
names (``petitions``, ``wage_lines``).  They restate each query in plain SQL;
tests run them in DuckDB and compare with the Spark result.
"""

from __future__ import annotations

from laborlens.functions.names import BRANDS, JOIN_PROFILE, REPORT_PROFILE, WAGE_PROFILE, NameProfile
from laborlens.operators.petitions import VALID_STATES


def sql_name_key(profile: NameProfile, expr: str) -> str:
    """DuckDB expression of a name key: lowercase, delete every match of
    each pass (``'g'`` replaces all matches), trim U+0000..U+0020."""
    out = f"lower({expr})"
    for pattern in profile.passes:
        out = f"regexp_replace({out}, '{pattern}', '', 'g')"
    return f"regexp_replace({out}, '^[\\x00-\\x20]+|[\\x00-\\x20]+\\z', '', 'g')"


def sql_brand_key(expr: str) -> str:
    cases = " ".join(f"WHEN contains(lower({expr}), '{b}') THEN '{b}'" for b in BRANDS)
    return f"(CASE {cases} ELSE lower({expr}) END)"


def sql_join_key(expr: str) -> str:
    return sql_name_key(JOIN_PROFILE, expr)


def sql_report_key(expr: str) -> str:
    return sql_name_key(REPORT_PROFILE, expr)


def sql_wage_key(expr: str) -> str:
    return sql_name_key(WAGE_PROFILE, expr)


_STATES = ", ".join(f"'{s}'" for s in VALID_STATES)

PETITIONS_CLEAN_SQL = f"""
SELECT DISTINCT fiscal_year, employer, initial_approvals, initial_denials,
       continuing_approvals, continuing_denials, naics, state
FROM petitions
WHERE fiscal_year IS NOT NULL AND employer IS NOT NULL AND initial_approvals IS NOT NULL
  AND initial_denials IS NOT NULL AND continuing_approvals IS NOT NULL
  AND continuing_denials IS NOT NULL AND naics IS NOT NULL AND state IS NOT NULL
  AND state IN ({_STATES})
"""

_CLEAN = f"WITH clean AS ({PETITIONS_CLEAN_SQL})"

PETITION_TOTALS_SQL = f"""{_CLEAN}
SELECT *, CAST(initial_approvals AS BIGINT) + continuing_approvals AS total_approvals,
       CAST(initial_denials AS BIGINT) + continuing_denials AS total_denials,
       CAST(initial_approvals AS BIGINT) + continuing_approvals + initial_denials + continuing_denials
         AS total_applications
FROM clean
"""


def _total_rate_sql(dim: str) -> str:
    return f"""{_CLEAN}
SELECT {dim}, CAST(sum(initial_approvals + continuing_approvals) AS BIGINT) AS total_approvals,
       CAST(sum(initial_denials + continuing_denials) AS BIGINT) AS total_denials,
       CAST(sum(initial_approvals + continuing_approvals + initial_denials + continuing_denials) AS BIGINT)
         AS total_applications,
       CAST(sum(initial_approvals + continuing_approvals) AS DOUBLE)
         / nullif(sum(initial_approvals + continuing_approvals + initial_denials + continuing_denials), 0)
         AS approval_rate
FROM clean WHERE fiscal_year > 2011 GROUP BY {dim}
"""


def _yearly_totals_sql(dim: str) -> str:
    return f"""{_CLEAN}
SELECT fiscal_year, {dim}, CAST(sum(initial_approvals + continuing_approvals) AS BIGINT) AS total_approvals,
       CAST(sum(initial_denials + continuing_denials) AS BIGINT) AS total_denials,
       CAST(sum(initial_approvals + continuing_approvals + initial_denials + continuing_denials) AS BIGINT)
         AS total_applications
FROM clean GROUP BY fiscal_year, {dim}
"""


TOTAL_RATE_BY_EMPLOYER_SQL = _total_rate_sql("employer")
TOTAL_RATE_BY_STATE_SQL = _total_rate_sql("state")
TOTAL_RATE_BY_INDUSTRY_SQL = _total_rate_sql("naics")
YEARLY_TOTALS_BY_EMPLOYER_SQL = _yearly_totals_sql("employer")
YEARLY_TOTALS_BY_STATE_SQL = _yearly_totals_sql("state")
YEARLY_TOTALS_BY_INDUSTRY_SQL = _yearly_totals_sql("naics")


def _initial_trend_sql(where: str) -> str:
    return f"""{_CLEAN}
SELECT fiscal_year, CAST(sum(initial_approvals) AS BIGINT) AS approvals,
       CAST(sum(initial_denials) AS BIGINT) AS denials,
       CAST(sum(initial_approvals) AS DOUBLE) / nullif(sum(initial_approvals) + sum(initial_denials), 0)
         AS approval_rate
FROM clean WHERE {where} GROUP BY fiscal_year
"""


APPROVAL_TREND_EMPLOYER_SQL = _initial_trend_sql("employer = 'AMAZONIA RIVER OUTFITTERS INC'")
APPROVAL_TREND_STATE_SQL = _initial_trend_sql("state = 'CA'")
APPROVAL_TREND_INDUSTRY_SQL = f"""{_CLEAN}
SELECT fiscal_year, CAST(sum(initial_approvals + continuing_approvals) AS BIGINT) AS total_approvals,
       CAST(sum(initial_denials + continuing_denials) AS BIGINT) AS total_denials,
       CAST(sum(initial_approvals + continuing_approvals + initial_denials + continuing_denials) AS BIGINT)
         AS total_applications,
       CAST(sum(initial_approvals + continuing_approvals) AS DOUBLE)
         / nullif(sum(initial_approvals + continuing_approvals + initial_denials + continuing_denials), 0)
         AS approval_rate
FROM clean WHERE naics = 54 GROUP BY fiscal_year
"""

EMPLOYER_STATE_YEAR_RATES_SQL = f"""{_CLEAN},
g AS (
  SELECT fiscal_year, state, employer, CAST(sum(initial_approvals) AS BIGINT) AS approvals,
         CAST(sum(initial_denials) AS BIGINT) AS denials
  FROM clean WHERE fiscal_year > 2011 GROUP BY fiscal_year, state, employer)
SELECT *, CAST(approvals AS DOUBLE) / nullif(approvals + denials, 0) AS approval_rate
FROM g WHERE approvals > 0
"""

RATE_BY_YEAR_INDUSTRY_EMPLOYER_SQL = f"""{_CLEAN},
k AS (SELECT fiscal_year, naics, {sql_brand_key(sql_report_key('employer'))} AS employer,
             initial_approvals, initial_denials FROM clean WHERE fiscal_year > 2011),
g AS (SELECT fiscal_year, naics, employer, CAST(sum(initial_approvals) AS BIGINT) AS approvals,
             CAST(sum(initial_denials) AS BIGINT) AS denials FROM k GROUP BY fiscal_year, naics, employer)
SELECT *, CAST(approvals AS DOUBLE) / nullif(approvals + denials, 0) AS approval_rate
FROM g WHERE approvals > 10
"""


def _pivot_sql(key: str, key_expr: str) -> str:
    cells = ",\n       ".join(
        f"CAST(sum(initial_approvals) FILTER (WHERE fiscal_year = {y}) AS BIGINT) AS \"{y}\"" for y in range(2009, 2020)
    )
    return f"""{_CLEAN}, k AS (SELECT {key_expr} AS {key}, fiscal_year, initial_approvals FROM clean)
SELECT {key},
       {cells}
FROM k GROUP BY {key}
"""


PIVOT_EMPLOYER_YEAR_SQL = _pivot_sql("employer", sql_brand_key(sql_report_key("employer")))
PIVOT_STATE_YEAR_SQL = _pivot_sql("state", "state")
PIVOT_INDUSTRY_YEAR_SQL = _pivot_sql("naics", "naics")


def _pivot_total_sql(pivot_sql: str, key: str) -> str:
    total = " + ".join(f'"{y}"' for y in range(2009, 2020))
    return f"SELECT *, CAST({total} AS BIGINT) AS total FROM ({pivot_sql}) p"


PIVOT_EMPLOYER_YEAR_TOTAL_SQL = _pivot_total_sql(PIVOT_EMPLOYER_YEAR_SQL, "employer")
PIVOT_INDUSTRY_YEAR_TOTAL_SQL = _pivot_total_sql(PIVOT_INDUSTRY_YEAR_SQL, "naics")


def _sums_sql(key_expr: str) -> str:
    return f"""{_CLEAN}, k AS (SELECT {key_expr} AS employer, initial_approvals, initial_denials
                         FROM clean WHERE fiscal_year > 2011)
SELECT employer, CAST(sum(initial_approvals) AS BIGINT) AS initial_approvals,
       CAST(sum(initial_denials) AS BIGINT) AS initial_denials,
       CAST(sum(initial_approvals) + sum(initial_denials) AS BIGINT) AS total
FROM k GROUP BY employer
"""


EMPLOYER_PETITION_SUMS_SQL = _sums_sql(sql_join_key("employer"))
EMPLOYER_PETITION_SUMS_BRANDS_SQL = _sums_sql(sql_brand_key(sql_join_key("employer")))

NORMALIZE_EMPLOYER_JOIN_KEY_SQL = f"""
SELECT employer, {sql_join_key('employer')} AS join_key
FROM (SELECT DISTINCT employer FROM petitions WHERE employer IS NOT NULL)
"""

NORMALIZE_EMPLOYER_REPORT_KEY_SQL = f"""
SELECT employer, {sql_report_key('employer')} AS report_key
FROM (SELECT DISTINCT employer FROM petitions WHERE employer IS NOT NULL)
"""

CANONICALIZE_BRANDS_SQL = f"""
WITH k AS (SELECT employer, {sql_report_key('employer')} AS report_key
           FROM (SELECT DISTINCT employer FROM petitions WHERE employer IS NOT NULL))
SELECT employer, report_key, {sql_brand_key('report_key')} AS brand_key FROM k
"""

EMPLOYER_SEARCH_SQL = f"""{_CLEAN}, k AS (
  SELECT fiscal_year, {sql_report_key('employer')} AS employer, initial_approvals, initial_denials,
         continuing_approvals, continuing_denials, naics, state FROM clean)
SELECT * FROM k WHERE contains(employer, 'amazon')
"""

NAME_VARIANT_AUDIT_SQL = f"""{_CLEAN}, k AS (
  SELECT employer, {sql_brand_key(sql_report_key('employer'))} AS canonical
  FROM (SELECT DISTINCT employer FROM clean))
SELECT employer, canonical FROM k WHERE contains(canonical, 'amazon')
"""

TOP_EMPLOYERS_IN_INDUSTRY_SQL = f"""{_CLEAN}, s AS (
  SELECT employer, CAST(sum(initial_approvals) AS BIGINT) AS approvals,
         CAST(sum(initial_denials) AS BIGINT) AS denials
  FROM clean WHERE naics = 54 GROUP BY employer),
r AS (SELECT CAST(row_number() OVER (ORDER BY approvals DESC, employer ASC) AS INTEGER) AS rank, * FROM s)
SELECT rank, employer, {sql_report_key('employer')} AS report_key, approvals, denials FROM r WHERE rank <= 20
"""

PETITIONS_REJECTED_SQL = f"""
WITH nn AS (SELECT * FROM petitions
            WHERE fiscal_year IS NOT NULL AND employer IS NOT NULL AND initial_approvals IS NOT NULL
              AND initial_denials IS NOT NULL AND continuing_approvals IS NOT NULL
              AND continuing_denials IS NOT NULL AND naics IS NOT NULL AND state IS NOT NULL),
g AS (SELECT fiscal_year, employer, initial_approvals, initial_denials, continuing_approvals,
             continuing_denials, naics, state, count(*) AS copies
      FROM nn GROUP BY ALL)
SELECT p.*, 'null' AS reason FROM petitions p
WHERE p.fiscal_year IS NULL OR p.employer IS NULL OR p.initial_approvals IS NULL OR p.initial_denials IS NULL
   OR p.continuing_approvals IS NULL OR p.continuing_denials IS NULL OR p.naics IS NULL OR p.state IS NULL
UNION ALL
SELECT fiscal_year, employer, initial_approvals, initial_denials, continuing_approvals, continuing_denials,
       naics, state, 'duplicate' FROM g, range(1, copies)
UNION ALL
SELECT fiscal_year, employer, initial_approvals, initial_denials, continuing_approvals, continuing_denials,
       naics, state, 'bad_state' FROM g WHERE state NOT IN ({_STATES})
"""

_NONNULL = (
    "fiscal_year IS NOT NULL AND employer IS NOT NULL AND initial_approvals IS NOT NULL"
    " AND initial_denials IS NOT NULL AND continuing_approvals IS NOT NULL"
    " AND continuing_denials IS NOT NULL AND naics IS NOT NULL AND state IS NOT NULL"
)

PETITION_PROFILE_SQL = f"""{_CLEAN},
counts AS (
  SELECT (SELECT count(*) FROM petitions) AS raw_rows,
         (SELECT count(*) FROM petitions WHERE {_NONNULL}) AS nonnull_rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM petitions WHERE {_NONNULL})) AS distinct_rows),
stats AS (
  SELECT count(*) AS clean_rows, count(DISTINCT employer) AS distinct_employers,
         count(DISTINCT fiscal_year) AS distinct_years, count(DISTINCT naics) AS distinct_naics,
         count(DISTINCT state) AS distinct_states,
         min(initial_approvals) AS min_initial_approvals, max(initial_approvals) AS max_initial_approvals,
         min(initial_denials) AS min_initial_denials, max(initial_denials) AS max_initial_denials,
         min(continuing_approvals) AS min_continuing_approvals, max(continuing_approvals) AS max_continuing_approvals,
         min(continuing_denials) AS min_continuing_denials, max(continuing_denials) AS max_continuing_denials,
         sum(initial_approvals) / nullif(sum(initial_approvals) + sum(initial_denials), 0) AS initial_approval_rate,
         sum(continuing_approvals) / nullif(sum(continuing_approvals) + sum(continuing_denials), 0)
           AS continuing_approval_rate
  FROM clean)
SELECT metric, CAST(value AS DOUBLE) AS value FROM (
  UNPIVOT (SELECT CAST(COLUMNS(*) AS DOUBLE) FROM counts, stats) ON COLUMNS(*) INTO NAME metric VALUE value)
"""

EMPLOYER_DISTINCT_COUNTS_SQL = f"""{_CLEAN},
names AS (SELECT DISTINCT employer, fiscal_year > 2011 AS recent FROM clean),
keyed AS (SELECT *, {sql_join_key('employer')} AS jk, {sql_report_key('employer')} AS rk FROM names),
wage AS (
  SELECT string_split(line, ',')[2] AS raw FROM wage_lines
  WHERE line <> ',employer,job title,base salary,location,submit date,start date,case status,state,year,month'
    AND (CASE WHEN rtrim(line, ',') = '' THEN 0 ELSE len(string_split(rtrim(line, ','), ',')) END) = 11),
m AS (
  SELECT (SELECT count(DISTINCT employer) FROM keyed) AS petition_raw,
         (SELECT count(DISTINCT employer) FROM keyed WHERE recent) AS petition_raw_after_2011,
         (SELECT count(DISTINCT jk) FROM keyed WHERE recent) AS petition_join_key_after_2011,
         (SELECT count(DISTINCT rk) FROM keyed) AS petition_report_key,
         (SELECT count(DISTINCT {sql_brand_key('rk')}) FROM keyed) AS petition_brand_key,
         (SELECT count(DISTINCT naics) FROM clean) AS naics,
         (SELECT count(DISTINCT state) FROM clean) AS states,
         (SELECT count(DISTINCT raw) FROM wage) AS wage_raw,
         (SELECT count(DISTINCT {sql_wage_key('raw')}) FROM wage) AS wage_key)
SELECT metric, CAST(value AS BIGINT) AS value FROM (
  UNPIVOT (SELECT CAST(COLUMNS(*) AS BIGINT) FROM m) ON COLUMNS(*) INTO NAME metric VALUE value)
"""
