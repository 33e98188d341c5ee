"""Reference SQL (DuckDB dialect) stating what the server log ETL queries return.

DuckDB's regular expressions (RE2) agree with Java's on the constructs the
rules use; texts with Unicode line separators are matched differently by the
two engines.
"""

# Capturing groups of a pattern: '(' not escaped, not inside a class, not '(?'
# unless it opens a named group '(?<name>'.
_GROUPS = r"""(length(s) - length(replace(s, '(', ''))
   - (length(s) - length(replace(s, '(?', ''))) // 2
   + len(regexp_extract_all(s, '\(\?<[^=!]')))"""

ETL_RULES_SQL = (f"SELECT log_name, pattern, CAST({_GROUPS} AS INTEGER) AS groups FROM (SELECT *, "
                 r"regexp_replace(regexp_replace(pattern, '\\.', 'e', 'g'), '\[[^\]]*\]', 'c', 'g') AS s "
                 "FROM etl_rules)")

LABELLED_LINES_SQL = r"""
SELECT file_path, line,
       string_split(file_path, '/')[-2] AS file_day,
       right(file_path, 2) AS file_hour,
       regexp_replace(string_split(file_path, '/')[-1], '\.[0-9]+\.[0-9]{2}$', '') AS log_name,
       regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
FROM server_lines
"""

_EXTRACTS = ", ".join(f"regexp_extract(t, pattern, {k})" for k in range(1, 10))

SERVER_RECORDS_SQL = f"""
WITH m AS (
  SELECT l.*, r.pattern, r.groups
  FROM ({LABELLED_LINES_SQL}) l JOIN ({ETL_RULES_SQL}) r USING (log_name)
  WHERE r.groups >= 3 AND l.t <> '' AND regexp_matches(l.t, r.pattern)
), g AS (
  SELECT file_hour, file_day, log_name, [{_EXTRACTS}][1:groups - 1] AS g FROM m
)
SELECT file_hour,
       CASE WHEN regexp_full_match(substr(g[2], 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 AND try_strptime(substr(g[2], 1, 10), '%Y-%m-%d') IS NOT NULL
            THEN substr(g[2], 1, 10) ELSE file_day END AS log_date,
       log_name,
       string_split(g[1], '=')[-1] AS server_id,
       g[1] AS mark,
       list_concat([g[2], string_split(g[1], '=')[-1]], g[3:]) AS fields,
       file_day
FROM g
"""

HOURLY_SERVER_LOG_ETL_SQL = (f"SELECT DISTINCT file_hour, log_date, log_name, server_id, mark, fields "
                             f"FROM ({SERVER_RECORDS_SQL})")

ROUTED_RECORD_LINES_SQL = ("SELECT file_hour, log_date, log_name, array_to_string(fields, chr(9)) || '!' || mark AS line "
                           f"FROM ({HOURLY_SERVER_LOG_ETL_SQL})")

ETL_LINE_COUNTS_SQL = f"SELECT log_name, count(*) AS n FROM ({SERVER_RECORDS_SQL}) GROUP BY log_name"

ETL_COUNT_REPORT_SQL = ("SELECT log_name, n, CASE WHEN length(log_name) >= 70 THEN log_name "
                        "ELSE rpad(log_name, 70, ' ') END || CAST(n AS VARCHAR) AS report_line "
                        f"FROM ({ETL_LINE_COUNTS_SQL})")

_DAILY = (f"(SELECT DISTINCT log_date, log_name, server_id, mark, fields FROM ({SERVER_RECORDS_SQL}))")

DAILY_RECORD_MERGE_SQL = f"SELECT log_date, log_name, server_id, fields FROM {_DAILY}"

DAILY_RECORDS_UPSERT_SQL = f"SELECT log_date, log_name, server_id, mark, fields FROM {_DAILY}"

RECORDS_PER_SERVER_DAY_SQL = (f"SELECT log_date, log_name, server_id, count(*) AS n FROM {_DAILY} "
                              "GROUP BY log_date, log_name, server_id")

DUPLICATE_SERVER_RECORDS_SQL = f"""
SELECT log_name, count(*) AS parsed,
       count(DISTINCT (file_hour, log_date, server_id, mark, fields)) AS hourly,
       count(DISTINCT (log_date, mark, fields)) AS daily
FROM ({SERVER_RECORDS_SQL}) GROUP BY log_name
"""

LATE_SERVER_RECORDS_SQL = (f"SELECT log_name, file_day, log_date, count(*) AS n FROM (SELECT DISTINCT * FROM "
                           f"({SERVER_RECORDS_SQL})) WHERE log_date <> file_day GROUP BY ALL")

UNRULED_SERVER_LINES_SQL = f"""
SELECT l.log_name,
       CASE WHEN r.groups IS NULL OR r.groups < 3 THEN 'no_rule' ELSE 'no_match' END AS reason,
       count(*) AS n
FROM ({LABELLED_LINES_SQL}) l LEFT JOIN ({ETL_RULES_SQL}) r USING (log_name)
WHERE l.t <> '' AND (r.groups IS NULL OR r.groups < 3 OR NOT regexp_matches(l.t, r.pattern))
GROUP BY ALL
"""

ETL_RULE_CHECK_SQL = f"""
SELECT r.log_name, r.groups, coalesce(r.groups >= 3, false) AS usable, count(l.log_name) AS lines
FROM ({ETL_RULES_SQL}) r LEFT JOIN ({LABELLED_LINES_SQL}) l USING (log_name)
GROUP BY ALL
"""

SERVER_FILE_LABELS_SQL = f"""
SELECT file_path, file_day, file_hour, log_name, count(*) AS lines,
       coalesce(bool_or(r.groups >= 3), false) AS ruled
FROM ({LABELLED_LINES_SQL}) l LEFT JOIN ({ETL_RULES_SQL}) r USING (log_name)
GROUP BY file_path, file_day, file_hour, log_name
"""

CHAT_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(fields[5], '[ \t\n\r\f]+')) AS word
  FROM {_DAILY} WHERE log_name = 'game.chat'
) WHERE word <> '' GROUP BY word
"""

ETL_RULE_COVERAGE_HOURLY_SQL = f"""
SELECT l.log_name, l.file_day, l.file_hour, count(*) AS lines,
       count(*) FILTER (WHERE r.groups >= 3 AND regexp_matches(l.t, r.pattern)) AS matched,
       (count(*) FILTER (WHERE r.groups >= 3 AND regexp_matches(l.t, r.pattern))) / count(*) AS share
FROM ({LABELLED_LINES_SQL}) l LEFT JOIN ({ETL_RULES_SQL}) r USING (log_name)
WHERE l.t <> ''
GROUP BY l.log_name, l.file_day, l.file_hour
"""

PLAYER_PROFILES_SQL = f"""
WITH activity AS (
  SELECT log_name, server_id, log_date,
         CASE log_name WHEN 'game.pay' THEN fields[4] WHEN 'game.rolesnap' THEN fields[1] ELSE fields[3] END AS role,
         CASE log_name WHEN 'game.login' THEN fields[6] WHEN 'game.rolesnap' THEN fields[4] END AS level,
         CASE WHEN try_strptime(log_date, '%Y-%m-%d') IS NOT NULL THEN log_date END AS day
  FROM {_DAILY} WHERE log_name IN ('game.login', 'game.pay', 'game.chat', 'game.rolesnap'))
SELECT role, count(*) FILTER (log_name = 'game.login') AS logins, count(*) FILTER (log_name = 'game.pay') AS payments,
       count(*) FILTER (log_name = 'game.chat') AS messages, count(*) FILTER (log_name = 'game.rolesnap') AS snapshots,
       count(DISTINCT server_id) AS servers, max(TRY_CAST(level AS BIGINT)) AS top_level, min(day) AS first_day, max(day) AS last_day
FROM activity GROUP BY role
"""
