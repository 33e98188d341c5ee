"""Reference SQL (DuckDB dialect) for the recommender, graph, matrix, ledger and text queries."""

# One row per (user, item) over rows with a preference: row count and top preference.
_USER_ITEMS = ("(SELECT user_id, item_id, count(*) AS c, max(pref) AS pref FROM ratings "
               "WHERE pref IS NOT NULL GROUP BY user_id, item_id)")

ITEM_COOCCURRENCE_SQL = (f"SELECT a.item_id AS item_a, b.item_id AS item_b, CAST(sum(a.c * b.c) AS BIGINT) AS n "
                         f"FROM {_USER_ITEMS} a JOIN {_USER_ITEMS} b USING (user_id) GROUP BY 1, 2")

PARTIAL_SCORES_SQL = (f"SELECT u.user_id, u.item_id AS item_a, c.item_b AS item_id, u.pref * c.n AS partial "
                      f"FROM {_USER_ITEMS} u JOIN ({ITEM_COOCCURRENCE_SQL}) c ON u.item_id = c.item_a")

ITEM_RECOMMENDATIONS_SQL = (f"SELECT user_id, item_id, sum(partial) AS score FROM ({PARTIAL_SCORES_SQL}) "
                            "GROUP BY user_id, item_id")

TOP_RECOMMENDATIONS_SQL = (
    "SELECT user_id, CAST(position AS INTEGER) AS position, item_id, score FROM ("
    "SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS position "
    f"FROM ({ITEM_RECOMMENDATIONS_SQL}) s WHERE NOT EXISTS (SELECT 1 FROM ratings r "
    "WHERE r.user_id = s.user_id AND r.item_id = s.item_id)) WHERE position <= 10")

# Ten recommendations from the pairs whose ids don't add up to a multiple of ten, against the other pairs.
RECOMMENDATION_RECALL_SQL = f"""
WITH pairs AS {_USER_ITEMS.replace("count(*) AS c, ", "")[:-1]}),
hidden AS (SELECT * FROM pairs WHERE (user_id + item_id) % 10 = 0),
known AS (SELECT * FROM pairs WHERE (user_id + item_id) % 10 <> 0),
cooc AS (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n FROM known a JOIN known b USING (user_id) GROUP BY 1, 2),
scores AS (SELECT k.user_id, c.item_b AS item_id, sum(k.pref * c.n) AS score FROM known k JOIN cooc c ON k.item_id = c.item_a
           GROUP BY 1, 2),
best AS (SELECT user_id, item_id FROM scores ANTI JOIN known USING (user_id, item_id)
         QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) <= 10)
SELECT user_id, count(*) AS hidden, (SELECT count(*) FROM best b WHERE b.user_id = h.user_id) AS recommended,
       count(*) FILTER ((user_id, item_id) IN (SELECT (user_id, item_id) FROM best)) AS hits
FROM hidden h GROUP BY user_id
"""

SIMILAR_ITEMS_SQL = (
    "SELECT item_a AS item_id, CAST(position AS INTEGER) AS position, item_b AS similar_item, n FROM ("
    "SELECT *, row_number() OVER (PARTITION BY item_a ORDER BY n DESC, item_b) AS position "
    f"FROM ({ITEM_COOCCURRENCE_SQL}) WHERE item_a <> item_b) WHERE position <= 10")

EXPLODE_USER_VECTORS_SQL = "SELECT user_id, item_id, pref FROM ratings"

LINK_TRANSITION_WEIGHTS_SQL = ("SELECT DISTINCT l.src, l.dst, 1.0 / d.deg AS weight FROM links l JOIN "
                               "(SELECT src, count(*) AS deg FROM links GROUP BY src) d USING (src)")

NODE_DEGREES_SQL = """
WITH ids AS (SELECT src AS id FROM links UNION SELECT dst FROM links)
SELECT id,
       (SELECT count(*) FROM links WHERE src = id) AS out_links,
       (SELECT count(DISTINCT dst) FROM links WHERE src = id) AS out_distinct,
       (SELECT count(*) FROM links WHERE dst = id) AS in_links,
       (SELECT count(DISTINCT src) FROM links WHERE dst = id) AS in_distinct
FROM ids
"""

DANGLING_PAGES_SQL = ("SELECT dst AS id, count(*) AS in_links FROM links "
                      "WHERE dst NOT IN (SELECT src FROM links) GROUP BY dst")

# One rank step from ranks of one: (1-d)/N * M + d * sum of weight x rank over in-links.
PAGERANK_ONE_STEP_SQL = f"""
WITH ids AS (SELECT src AS id FROM links UNION SELECT dst FROM links),
w AS ({LINK_TRANSITION_WEIGHTS_SQL}),
m AS (SELECT count(DISTINCT src) * 1.0 AS m FROM links),
c AS (SELECT dst AS id, sum(weight) AS s FROM w GROUP BY dst)
SELECT ids.id, 0.15 / (SELECT count(*) FROM ids) * (SELECT m FROM m) + 0.85 * coalesce(c.s, 0) AS rank
FROM ids LEFT JOIN c USING (id)
"""

BEST_ROW_MATCHES_SQL = """
WITH a AS (SELECT i, j, sum(v) AS v FROM matrix_a GROUP BY i, j),
     d AS (SELECT i, unnest(vals) AS v, generate_subscripts(vals, 1) AS j FROM dense_rows),
     scores AS (SELECT a.i, d.i AS match_i, CAST(sum(a.v * d.v) AS BIGINT) AS score FROM a JOIN d USING (j) GROUP BY 1, 2)
SELECT i, CAST(row_number() OVER (PARTITION BY i ORDER BY score DESC, match_i) AS INTEGER) AS position, match_i, score
FROM scores QUALIFY position <= 10
"""

SPARSE_MATRIX_PRODUCT_SQL = """
WITH a AS (SELECT i, j, sum(v) AS v FROM matrix_a GROUP BY i, j),
     b AS (SELECT i, j, sum(v) AS v FROM matrix_b GROUP BY i, j)
SELECT a.i, b.j, CAST(sum(a.v * b.v) AS BIGINT) AS v FROM a JOIN b ON a.j = b.i GROUP BY a.i, b.j
"""

SPARSE_MATRIX_PRODUCT_FULL_SQL = f"""
WITH rows AS (SELECT DISTINCT i FROM matrix_a), cols AS (SELECT range AS j FROM range(1, 17)),
p AS ({SPARSE_MATRIX_PRODUCT_SQL})
SELECT rows.i, cols.j, coalesce(p.v, 0) AS v FROM rows CROSS JOIN cols LEFT JOIN p ON p.i = rows.i AND p.j = cols.j
"""

DENSE_MATRIX_PRODUCT_SQL = """
WITH a AS (SELECT i, unnest(vals) AS v, generate_subscripts(vals, 1) AS k FROM dense_rows),
     b AS (SELECT i AS k, j, sum(v) AS v FROM matrix_b GROUP BY i, j),
     cols AS (SELECT range AS j FROM range(1, 17)),
     p AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM a JOIN b USING (k) GROUP BY a.i, b.j)
SELECT d.i, cols.j, CAST(coalesce(p.v, 0) AS BIGINT) AS v
FROM dense_rows d CROSS JOIN cols LEFT JOIN p ON p.i = d.i AND p.j = cols.j
"""

# Ledger lines: trailing CR dropped, split on commas and tabs, trailing empty
# fields dropped; good trade lines have 4 fields, good cost lines 2.
LEDGER_PARSED_SQL = r"""
WITH t AS (
  SELECT file_path, line, regexp_extract(file_path, '(?:^|/)biz/([^/]+)/', 1) AS ledger,
         string_split_regex(regexp_replace(regexp_replace(line, '\r$', ''), '[\t,]+$', ''), '[\t,]') AS f
  FROM ledger_lines
), g AS (
  SELECT *,
    CASE WHEN ledger IN ('purchase', 'sell') THEN
           len(f) = 4 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
           AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
           AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
           AND regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(f[4], '%Y-%m-%d') IS NOT NULL
         WHEN ledger = 'other' THEN
           len(f) = 2 AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_strptime(f[1], '%Y-%m-%d') IS NOT NULL
           AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
         ELSE false END AS good
  FROM t
)
SELECT file_path, line, ledger, coalesce(good, false) AS good,
       CASE WHEN good AND ledger <> 'other' THEN CAST(f[1] AS BIGINT) END AS id,
       CASE WHEN good AND ledger <> 'other' THEN CAST(f[2] AS BIGINT) END AS quantity,
       CASE WHEN good AND ledger <> 'other' THEN CAST(f[3] AS BIGINT) END AS price,
       CASE WHEN good AND ledger = 'other' THEN CAST(f[2] AS BIGINT) END AS amount,
       CASE WHEN good THEN CASE WHEN ledger = 'other' THEN f[1] ELSE f[4] END END AS day
FROM g
"""

LEDGER_ROWS_SQL = f"SELECT ledger, id, quantity, price, amount, day FROM ({LEDGER_PARSED_SQL}) WHERE good"

BAD_LEDGER_LINES_SQL = f"SELECT file_path, line FROM ({LEDGER_PARSED_SQL}) WHERE NOT good"

MONTHLY_LEDGER_TOTALS_SQL = (
    "SELECT ledger, substr(day, 1, 7) AS month, count(*) AS rows, "
    "CAST(sum(CASE WHEN ledger = 'other' THEN amount ELSE quantity * price END) AS BIGINT) AS total "
    f"FROM ({LEDGER_ROWS_SQL}) GROUP BY 1, 2")

MONTHLY_PROFIT_SQL = f"""
WITH t AS ({MONTHLY_LEDGER_TOTALS_SQL})
SELECT month,
       max(total) FILTER (WHERE ledger = 'sell') AS sales,
       max(total) FILTER (WHERE ledger = 'purchase') AS purchases,
       coalesce(max(total) FILTER (WHERE ledger = 'other'), 0) AS other,
       max(total) FILTER (WHERE ledger = 'sell') - max(total) FILTER (WHERE ledger = 'purchase')
         - coalesce(max(total) FILTER (WHERE ledger = 'other'), 0) AS profit
FROM t GROUP BY month
"""

PROFIT_FOR_MONTH_SQL = f"""
WITH r AS (SELECT * FROM ({LEDGER_ROWS_SQL}) WHERE starts_with(day, '2025-01'))
SELECT '2025-01' AS month,
       CAST(sum(quantity * price) FILTER (WHERE ledger = 'sell') AS BIGINT) AS sales,
       CAST(sum(quantity * price) FILTER (WHERE ledger = 'purchase') AS BIGINT) AS purchases,
       CAST(coalesce(sum(amount) FILTER (WHERE ledger = 'other'), 0) AS BIGINT) AS other,
       CAST(sum(quantity * price) FILTER (WHERE ledger = 'sell') - sum(quantity * price) FILTER (WHERE ledger = 'purchase')
            - coalesce(sum(amount) FILTER (WHERE ledger = 'other'), 0) AS BIGINT) AS profit
FROM r
"""

WORD_COUNT_SQL = (r"SELECT word, count(*) AS n FROM (SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) "
                  r"AS word FROM documents) WHERE word <> '' GROUP BY word")
