"""Reference SQL (DuckDB dialect) stating what the web-log queries return.

The tests run these over the same tables with DuckDB and compare the rows
with the Spark jobs, so each statement is an independent definition of the
result, not a copy of the job's plan.
"""

# Beacon lines parsed into hits: split on single spaces after trailing spaces
# are removed; valid with ten tokens and an integer status below 400.
BEACON_HITS_SQL = r"""
WITH t AS (
  SELECT file_path, line, string_split(rtrim(line, ' '), ' ') AS tok,
         string_split(file_path, '/') AS pp
  FROM beacon_lines
), h AS (
  SELECT file_path, line,
         len(tok) = 10 AS ten,
         CASE WHEN len(tok) = 10 THEN tok[1] END AS remote_addr,
         CASE WHEN len(tok) = 10 THEN try_strptime(substr(tok[2], 2), '%d/%b/%Y:%H:%M:%S') END AS ts,
         CASE WHEN len(tok) = 10 AND regexp_full_match(tok[9], '[+-]?[0-9]+')
              THEN TRY_CAST(tok[9] AS INTEGER) END AS status,
         CASE WHEN len(tok) = 10 THEN tok[10] END AS page,
         CASE WHEN len(tok) = 10 THEN string_split(regexp_replace(tok[6], '&+$', ''), '&') END AS p,
         concat_ws('-', pp[-5], pp[-4], pp[-3]) AS day, pp[-2] AS hour
  FROM t
)
SELECT file_path, line, remote_addr, ts, status, page,
       CASE WHEN p[1] IS NOT NULL THEN substr(p[1], strpos(p[1], '=') + 1) END AS browser,
       CASE WHEN p[2] IS NOT NULL THEN substr(p[2], strpos(p[2], '=') + 1) END AS client_type,
       CASE WHEN p[3] IS NOT NULL THEN substr(p[3], strpos(p[3], '=') + 1) END AS referrer,
       day, hour, coalesce(ten AND status < 400, false) AS valid
FROM h
"""

_VALID = f"(SELECT * FROM ({BEACON_HITS_SQL}) WHERE valid)"

BEACON_PAGE_VIEWS_SQL = f"SELECT page, count(*) AS n FROM {_VALID} GROUP BY page"

BEACON_CLIENT_VIEWS_SQL = f"SELECT client_type, count(*) AS n FROM {_VALID} GROUP BY client_type"

CLIENT_BROWSER_VIEWS_SQL = (f"SELECT client_type, browser, count(*) AS n FROM {_VALID} "
                            "GROUP BY client_type, browser")

BEACON_HOURLY_VIEWS_SQL = (f"SELECT strftime(ts, '%Y%m%d%H') AS hour, count(*) AS n FROM {_VALID} "
                           "WHERE ts IS NOT NULL GROUP BY 1")

BEACON_BROWSER_HOURLY_SQL = (f"SELECT day, hour, browser, count(*) AS n FROM {_VALID} "
                             r"WHERE regexp_replace(browser, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' "
                             "GROUP BY day, hour, browser")

BEACON_BROWSER_DAILY_SQL = (f"SELECT day, browser, count(*) AS n FROM {_VALID} "
                            r"WHERE regexp_replace(browser, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' "
                            "GROUP BY day, browser")

DISTINCT_IPS_PER_PAGE_SQL = f"SELECT page, count(DISTINCT remote_addr) AS n FROM {_VALID} GROUP BY page"

DISTINCT_IPS_PER_HOUR_SQL = (f"SELECT strftime(ts, '%Y%m%d%H') AS hour, count(DISTINCT remote_addr) AS n "
                             f"FROM {_VALID} WHERE ts IS NOT NULL GROUP BY 1")

DISTINCT_IPS_TOTAL_SQL = f"SELECT count(DISTINCT remote_addr) AS n FROM {_VALID}"

RUNNING_DISTINCT_IPS_SQL = (f"SELECT remote_addr, row_number() OVER (ORDER BY remote_addr) AS n "
                            f"FROM (SELECT DISTINCT remote_addr FROM {_VALID})")

ORDERED_PAGE_VIEWS_SQL = (f"SELECT row_number() OVER (ORDER BY page) AS position, page, n "
                          f"FROM ({BEACON_PAGE_VIEWS_SQL})")

# Referring domain: short texts kept whole, else quotes and schemes removed
# and the text cut before its first '/' unless that slash leads.
_DOMAIN = r"""CASE WHEN length(referrer) < 8 THEN referrer
     ELSE CASE WHEN strpos(s, '/') > 1 THEN substr(s, 1, strpos(s, '/') - 1) ELSE s END END"""

_WITH_DOMAIN = (f"(SELECT *, {_DOMAIN} AS domain FROM (SELECT *, replace(replace(replace(referrer, '\"', ''), "
                f"'http://', ''), 'https://', '') AS s FROM {_VALID}))")

REFERRER_DOMAIN_VIEWS_SQL = f"SELECT domain, count(*) AS n FROM {_WITH_DOMAIN} GROUP BY domain"

REFERRER_DOMAIN_BY_PAGE_SQL = f"SELECT page, domain, count(*) AS n FROM {_WITH_DOMAIN} GROUP BY page, domain"

ALLOWED_PAGE_VIEWS_SQL = (f"SELECT page, count(*) AS n FROM {_VALID} "
                          "WHERE starts_with(regexp_replace(page, '^\"|\"$', '', 'g'), 'http://event.') GROUP BY page")

BEACON_INVALID_LINES_SQL = r"""
WITH t AS (
  SELECT string_split(file_path, '/') AS pp, string_split(rtrim(line, ' '), ' ') AS tok FROM beacon_lines
), r AS (
  SELECT concat_ws('-', pp[-5], pp[-4], pp[-3]) AS day,
         CASE WHEN len(tok) <> 10 THEN 'tokens'
              WHEN NOT regexp_full_match(tok[9], '[+-]?[0-9]+') OR TRY_CAST(tok[9] AS INTEGER) IS NULL THEN 'status_text'
              WHEN TRY_CAST(tok[9] AS INTEGER) >= 400 THEN 'status_error' END AS reason
  FROM t
)
SELECT day, reason, count(*) AS n FROM r WHERE reason IS NOT NULL GROUP BY day, reason
"""

LATE_BEACON_LINES_SQL = (
    "SELECT path_hour, date_trunc('hour', ts) AS line_hour, "
    "CAST(date_diff('hour', date_trunc('hour', ts), path_hour) AS BIGINT) AS delay_hours, count(*) AS n "
    "FROM (SELECT *, strptime('20' || replace(day, '-', '-') || ' ' || hour, '%Y-%m-%d %H') AS path_hour "
    f"FROM {_VALID}) WHERE ts IS NOT NULL AND ts < path_hour GROUP BY 1, 2, 3")

DAILY_BEACON_SUMMARY_SQL = (
    "SELECT day, count(*) AS lines, count(*) FILTER (WHERE valid) AS hits, "
    "count(DISTINCT remote_addr) FILTER (WHERE valid) AS addresses, "
    f"count(DISTINCT page) FILTER (WHERE valid) AS pages FROM ({BEACON_HITS_SQL}) GROUP BY day")

TOP_PAGES_PER_DAY_SQL = (
    "SELECT day, position, page, n FROM (SELECT day, page, n, "
    "CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, page) AS INTEGER) AS position "
    f"FROM (SELECT day, page, count(*) AS n FROM {_VALID} GROUP BY day, page)) WHERE position <= 10")

BEACON_FILE_LINE_COUNTS_SQL = (
    "SELECT file_path, any_value(day) AS day, any_value(hour) AS hour, count(*) AS lines, "
    "count(*) FILTER (WHERE line = '') AS empty, count(*) FILTER (WHERE valid) AS valid "
    f"FROM ({BEACON_HITS_SQL}) GROUP BY file_path")

# Combined log lines: split on single spaces; a hit has 13 or more tokens and
# an integer status (token 8).
COMBINED_HITS_SQL = r"""
WITH t AS (SELECT string_split(rtrim(line, ' '), ' ') AS tok FROM combined_lines)
SELECT tok[1] AS remote_addr, tok[2] AS remote_user,
       try_strptime(substr(tok[4], 2), '%d/%b/%Y:%H:%M:%S') AS ts,
       tok[7] AS page, TRY_CAST(tok[9] AS INTEGER) AS status,
       CASE WHEN regexp_full_match(tok[10], '[+-]?[0-9]+') THEN TRY_CAST(tok[10] AS BIGINT) END AS body_bytes,
       tok[11] AS referrer, tok[12] || ' ' || tok[13] AS agent,
       TRY_CAST(tok[9] AS INTEGER) < 400 AS valid
FROM t
WHERE len(tok) >= 13 AND regexp_full_match(tok[9], '[+-]?[0-9]+') AND TRY_CAST(tok[9] AS INTEGER) IS NOT NULL
"""

_COMBINED_VALID = f"(SELECT * FROM ({COMBINED_HITS_SQL}) WHERE valid)"

COMBINED_PAGE_VIEWS_SQL = f"SELECT page, count(*) AS n FROM {_COMBINED_VALID} GROUP BY page"

COMBINED_HOURLY_VIEWS_SQL = (f"SELECT strftime(ts, '%Y%m%d%H') AS hour, count(*) AS n FROM {_COMBINED_VALID} "
                             "WHERE ts IS NOT NULL GROUP BY 1")

COMBINED_AGENT_VIEWS_SQL = f"SELECT agent, count(*) AS n FROM {_COMBINED_VALID} GROUP BY agent"

COMBINED_DISTINCT_IPS_SQL = f"SELECT page, count(DISTINCT remote_addr) AS n FROM {_COMBINED_VALID} GROUP BY page"

COMBINED_REFERRER_DOMAIN_VIEWS_SQL = (
    f"SELECT {_DOMAIN} AS domain, count(*) AS n FROM (SELECT *, replace(replace(replace(referrer, '\"', ''), "
    f"'http://', ''), 'https://', '') AS s FROM {_COMBINED_VALID}) GROUP BY 1")

INCREMENTAL_BEACON_INGEST_SQL = f"SELECT file_path, line, valid, day, hour FROM ({BEACON_HITS_SQL})"

STREAMING_HOURLY_VIEWS_SQL = (f"SELECT date_trunc('hour', ts) AS window_start, count(*) AS n FROM {_VALID} "
                              "WHERE ts IS NOT NULL GROUP BY 1")

STREAMING_DAILY_DISTINCT_IPS_SQL = (f"SELECT strftime(ts, '%Y-%m-%d') AS day, count(DISTINCT remote_addr) AS n "
                                    f"FROM {_VALID} WHERE ts IS NOT NULL GROUP BY 1")

REFERRER_DOMAIN_DAILY_SQL = f"SELECT day, domain, count(*) AS n FROM {_WITH_DOMAIN} GROUP BY day, domain"

BEACON_STATUS_DAILY_SQL = (f"SELECT day, status, count(*) AS n FROM ({BEACON_HITS_SQL}) "
                           "WHERE status IS NOT NULL GROUP BY day, status")

NEW_RETURNING_IPS_DAILY_SQL = f"""
WITH pairs AS (SELECT DISTINCT remote_addr, day FROM {_VALID}),
firsts AS (SELECT remote_addr, min(day) AS first_day FROM pairs GROUP BY remote_addr)
SELECT day, count(*) FILTER (WHERE day = first_day) AS new_addresses,
       count(*) FILTER (WHERE day > first_day) AS returning_addresses
FROM pairs JOIN firsts USING (remote_addr) GROUP BY day
"""
