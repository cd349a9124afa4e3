"""DuckDB statements of the web-log and device-log queries, as independent
checks.  DuckDB's ``string_split`` keeps empty fields, like Spark's split
with a negative limit."""

from __future__ import annotations

WEBLOG_PARSE_SQL = """
SELECT line_id, file_name, string_split(line, ' ')[1] AS ip, string_split(line, ' ')[3] AS user_id
FROM weblog WHERE len(string_split(line, ' ')) >= 3
"""

REQUESTS_PER_USER_SQL = f"""
SELECT user_id, CAST(count(*) AS BIGINT) AS requests FROM ({WEBLOG_PARSE_SQL}) GROUP BY user_id
"""

VISIT_FREQUENCY_SQL = f"""
SELECT CAST(requests AS BIGINT) AS visits, CAST(count(*) AS BIGINT) AS users,
       '(' || requests || ':' || count(*) || ')' AS label
FROM ({REQUESTS_PER_USER_SQL}) GROUP BY requests
"""

USER_IP_LISTS_SQL = f"""
SELECT user_id, list_sort(list(ip)) AS ips FROM ({WEBLOG_PARSE_SQL}) GROUP BY user_id
"""

USER_DISTINCT_IPS_SQL = f"""
SELECT user_id, list_sort(list(DISTINCT ip)) AS ips, CAST(count(DISTINCT ip) AS BIGINT) AS n_ips
FROM ({WEBLOG_PARSE_SQL}) GROUP BY user_id
"""

ACCOUNT_IP_LISTS_SQL = f"""
SELECT * FROM ({USER_IP_LISTS_SQL}) u
WHERE u.user_id IN (SELECT string_split(line, ',')[1] FROM accounts)
"""

TOP_REQUESTING_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, user_id ASC) AS INTEGER) AS rank, user_id, requests
FROM ({REQUESTS_PER_USER_SQL}) ORDER BY requests DESC, user_id ASC LIMIT 10
"""

DEVICE_STATUS_CLEAN_SQL = """
WITH d AS (SELECT line_id, line, substr(line, 20, 1) AS delim FROM device_status WHERE length(line) >= 20),
s AS (SELECT line_id, string_split(line, delim) AS f,
             CASE WHEN rtrim(line, delim) = '' THEN 0 ELSE len(string_split(rtrim(line, delim), delim)) END AS n
      FROM d)
SELECT line_id, f[1] AS date,
       CASE WHEN strpos(f[2], ' ') > 0 THEN substr(f[2], 1, strpos(f[2], ' ') - 1) ELSE f[2] END AS manufacturer,
       f[3] AS device_id, f[13] AS latitude, f[14] AS longitude
FROM s WHERE n = 14
"""

DAILY_USERS_SQL = f"""
SELECT day, CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT nullif(user_id, '-')) AS BIGINT) AS users
FROM (SELECT p.user_id,
             CAST(try_strptime(regexp_extract(w.line, '^[^\\[]*\\[(\\d\\d/[A-Z][a-z][a-z]/\\d{{4}}):', 1), '%d/%b/%Y') AS DATE) AS day
      FROM ({WEBLOG_PARSE_SQL}) p JOIN weblog w USING (line_id))
WHERE day IS NOT NULL GROUP BY day
"""
