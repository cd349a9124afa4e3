"""DuckDB statements of the salary-study queries, as independent checks."""

from __future__ import annotations

from laborlens.functions.titles import WAGE_TITLE_OTHER, WAGE_TITLE_PREFIXES
from laborlens.operators.wages import WAGE_HEADER
from laborlens.plans.petitions_sql import (
    EMPLOYER_STATE_YEAR_RATES_SQL,
    PETITIONS_CLEAN_SQL,
    TOTAL_RATE_BY_EMPLOYER_SQL,
    sql_join_key,
    sql_wage_key,
)

_TITLE = "CASE " + " ".join(
    f"WHEN starts_with(f[3], '{p}') THEN '{r}'" for p, r in WAGE_TITLE_PREFIXES
) + f" ELSE '{WAGE_TITLE_OTHER}' END"

PARSED_WAGE_LINES_SQL = f"""
SELECT line_id, file_name, line, string_split(line, ',') AS f,
       CASE WHEN rtrim(line, ',') = '' THEN 0 ELSE len(string_split(rtrim(line, ','), ',')) END AS fields,
       line = '{WAGE_HEADER}' AS is_header
FROM wage_lines
"""

WAGE_FILINGS_CLEAN_SQL = f"""
WITH p AS ({PARSED_WAGE_LINES_SQL})
SELECT line_id, {sql_wage_key('f[2]')} AS employer, {_TITLE} AS job_title,
       CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS base_salary,
       f[8] AS case_status, f[9] AS state, TRY_CAST(f[10] AS INTEGER) AS year, TRY_CAST(f[11] AS INTEGER) AS month
FROM p WHERE NOT is_header AND fields = 11
"""

WAGE_LINES_REJECTED_SQL = f"""
WITH p AS ({PARSED_WAGE_LINES_SQL})
SELECT line_id, file_name, line, CASE WHEN is_header THEN 'header' ELSE 'field_count' END AS reason,
       CAST(fields AS INTEGER) AS fields
FROM p WHERE is_header OR fields <> 11
"""

CLASSIFY_WAGE_TITLES_SQL = f"""
WITH p AS ({PARSED_WAGE_LINES_SQL})
SELECT DISTINCT f[3] AS title, {_TITLE} AS role FROM p WHERE NOT is_header AND fields = 11
"""

NORMALIZE_EMPLOYER_WAGE_KEY_SQL = f"""
WITH p AS ({PARSED_WAGE_LINES_SQL}),
n AS (SELECT DISTINCT f[2] AS employer FROM p WHERE NOT is_header AND fields = 11)
SELECT employer, {sql_wage_key('employer')} AS wage_key FROM n
"""

WAGE_MEDIANS_EXACT_SQL = f"""
WITH w AS ({WAGE_FILINGS_CLEAN_SQL})
SELECT year, state, employer, CAST(quantile_disc(base_salary, 0.5) AS BIGINT) AS salary_median,
       CAST(count(*) AS BIGINT) AS n_filings
FROM w GROUP BY year, state, employer
"""

RATES_CLEAN_SQL = f"""
WITH r AS ({EMPLOYER_STATE_YEAR_RATES_SQL})
SELECT fiscal_year, state, {sql_wage_key('employer')} AS employer, approval_rate
FROM r WHERE NOT contains(employer, ',')
"""

WAGE_RATE_JOIN_SQL = f"""
WITH m AS ({WAGE_MEDIANS_EXACT_SQL}), r AS ({RATES_CLEAN_SQL})
SELECT m.year, m.state, m.employer, m.salary_median, r.approval_rate
FROM m JOIN r ON m.year = r.fiscal_year AND m.state = r.state AND m.employer = r.employer
WHERE m.employer <> '' AND m.salary_median IS NOT NULL AND r.approval_rate IS NOT NULL AND r.approval_rate <> 0
"""

WAGE_STATUS_SHARE_SQL = f"""
WITH w AS ({WAGE_FILINGS_CLEAN_SQL}),
c AS (SELECT case_status, CAST(count(*) AS BIGINT) AS records FROM w GROUP BY case_status)
SELECT case_status, records, CAST(sum(records) OVER () AS BIGINT) AS total,
       floor((200 * records + sum(records) OVER ()) / (2 * sum(records) OVER ())) / 100.0 AS share
FROM c
"""

WAGE_EMPLOYER_RATE_ATTACH_SQL = f"""
WITH w AS (SELECT line_id, {sql_join_key('employer')} AS employer_key, base_salary
           FROM ({WAGE_FILINGS_CLEAN_SQL})),
t AS (SELECT employer AS petition_employer, {sql_join_key('employer')} AS employer_key,
             total_approvals, approval_rate FROM ({TOTAL_RATE_BY_EMPLOYER_SQL}))
SELECT w.line_id, t.petition_employer, w.employer_key, w.base_salary, t.total_approvals, t.approval_rate
FROM w JOIN t ON w.employer_key = t.employer_key WHERE w.employer_key <> ''
"""

WAGE_MEDIANS_SQL = f"""
WITH w AS ({WAGE_FILINGS_CLEAN_SQL})
SELECT year, state, employer, CAST(quantile_disc(base_salary, 0.5) AS BIGINT) AS salary_median
FROM w GROUP BY year, state, employer
"""

WAGE_PROFILE_SQL = f"""
WITH p AS ({PARSED_WAGE_LINES_SQL}), w AS ({WAGE_FILINGS_CLEAN_SQL}),
m AS (
  SELECT (SELECT count(*) FROM wage_lines) AS raw_lines,
         (SELECT count(*) FROM p WHERE is_header) AS header_lines,
         (SELECT count(*) FROM w) AS clean_rows,
         (SELECT count(DISTINCT f[2]) FROM p WHERE NOT is_header AND fields = 11) AS distinct_raw_employers,
         (SELECT count(DISTINCT employer) FROM w) AS distinct_clean_employers,
         (SELECT min(base_salary) FROM w) AS min_salary,
         (SELECT max(base_salary) FROM w) AS max_salary,
         (SELECT count(DISTINCT year) FROM w) AS distinct_years,
         (SELECT count(*) FROM w WHERE case_status = 'CERTIFIED') AS certified,
         (SELECT count(*) FROM w WHERE case_status = 'WITHDRAWN') AS withdrawn,
         (SELECT count(*) FROM w WHERE case_status = 'DENIED') AS denied)
SELECT metric, CAST(value AS BIGINT) AS value FROM (
  UNPIVOT (SELECT CAST(COLUMNS(*) AS BIGINT) FROM m) ON COLUMNS(*) INTO NAME metric VALUE value)
"""

_JOINED_PAIRS_SQL = f"""
WITH m AS ({WAGE_MEDIANS_EXACT_SQL}), r AS ({RATES_CLEAN_SQL})
SELECT m.salary_median, r.approval_rate
FROM m JOIN r ON m.year = r.fiscal_year AND m.state = r.state AND m.employer = r.employer
WHERE m.employer <> ''
"""

WAGE_RATE_STAGE_COUNTS_SQL = f"""
WITH m AS (
  SELECT (SELECT count(*) FROM wage_lines) AS raw_wage_lines,
         (SELECT count(*) FROM ({WAGE_FILINGS_CLEAN_SQL})) AS clean_wages,
         (SELECT count(*) FROM ({WAGE_LINES_REJECTED_SQL})) AS rejected_wage_lines,
         (SELECT count(*) FROM petitions) AS raw_petitions,
         (SELECT count(*) FROM ({PETITIONS_CLEAN_SQL})) AS clean_petitions,
         (SELECT count(*) FROM ({EMPLOYER_STATE_YEAR_RATES_SQL})) AS rates,
         (SELECT count(*) FROM ({RATES_CLEAN_SQL})) AS clean_rates,
         (SELECT count(*) FROM ({WAGE_MEDIANS_EXACT_SQL})) AS medians,
         (SELECT count(*) FROM ({_JOINED_PAIRS_SQL})) AS joined,
         (SELECT count(*) FROM ({_JOINED_PAIRS_SQL}) WHERE approval_rate = 0) AS zero_rate,
         (SELECT count(*) FROM ({WAGE_RATE_JOIN_SQL})) AS kept)
SELECT stage, CAST("rows" AS BIGINT) AS "rows" FROM (
  UNPIVOT (SELECT CAST(COLUMNS(*) AS BIGINT) FROM m) ON COLUMNS(*) INTO NAME stage VALUE "rows")
"""

FILING_LATEST_RATE_SQL = f"""
WITH w AS (SELECT line_id, {sql_join_key('employer')} AS employer_key, year FROM ({WAGE_FILINGS_CLEAN_SQL})),
r AS (SELECT {sql_join_key('employer')} AS rate_key, fiscal_year AS rate_year,
             CAST(sum(initial_approvals) AS BIGINT) AS approvals, CAST(sum(initial_denials) AS BIGINT) AS denials
      FROM ({PETITIONS_CLEAN_SQL}) GROUP BY 1, 2 HAVING sum(initial_approvals) + sum(initial_denials) > 0)
SELECT line_id, employer_key, year, rate_year, approvals, denials, approvals / (approvals + denials) AS approval_rate
FROM w ASOF LEFT JOIN r ON nullif(w.employer_key, '') = r.rate_key AND w.year >= r.rate_year
"""
