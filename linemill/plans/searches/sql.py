"""DuckDB reference SQL for the search queries."""

from string import ascii_lowercase, ascii_uppercase

from linemill.plans.sql_parts import strict_timestamp, integer, split, utf8_hash

_SPLIT_LINES = f"SELECT *, {split()} AS f FROM search_log"
_TO_LOWER = f"'{ascii_uppercase}', '{ascii_lowercase}'"

CLEAN_LINES = f"SELECT line_id, line FROM ({_SPLIT_LINES}) WHERE len(f) = 6"

CLEAN_SEARCH_LOG = f"SELECT line FROM ({CLEAN_LINES})"

SEARCHES_PER_USER = f"""
SELECT user_id, n, CAST({utf8_hash("user_id")} % 5 AS INTEGER) AS shard
FROM (SELECT f[2] AS user_id, count(*) AS n FROM ({_SPLIT_LINES}) WHERE len(f) >= 2 GROUP BY 1)
"""

MALFORMED_COUNT = f"""
SELECT file_name, count(*) AS total, count(*) FILTER (len(f) = 6) AS kept,
       count(*) FILTER (len(f) IS DISTINCT FROM 6) AS malformed
FROM ({_SPLIT_LINES})
GROUP BY file_name
"""

DISTINCT_SEARCH_LINES = """
SELECT line, count(*) AS copies, min(line_id) AS first_line_id
FROM search_log
WHERE line IS NOT NULL
GROUP BY line
"""

SHARD_SKEW_REPORT = f"""
SELECT shard, count(*) AS n_users, CAST(sum(n) AS BIGINT) AS n_lines,
       first(user_id ORDER BY n DESC, user_id) AS top_user, max(n) AS top_lines,
       sum(n) / (sum(sum(n)) OVER () / 5) AS load_ratio
FROM ({SEARCHES_PER_USER})
GROUP BY shard
"""

PARSE_SEARCHES = f"""
SELECT * FROM (
    SELECT line_id, {strict_timestamp("f[1]", "%Y%m%d%H%M%S")} AS search_time, f[2] AS user_id,
           f[3] AS query, {integer("f[4]")} AS result_rank, {integer("f[5]")} AS click_no,
           f[6] AS url
    FROM ({_SPLIT_LINES})
    WHERE len(f) = 6
)
WHERE search_time IS NOT NULL AND result_rank IS NOT NULL AND click_no IS NOT NULL
"""

SEARCH_SESSIONS = f"""
WITH gaps AS (
    SELECT *, epoch(search_time) - epoch(lag(search_time) OVER by_time) AS idle
    FROM ({PARSE_SEARCHES})
    WINDOW by_time AS (PARTITION BY user_id ORDER BY search_time)
), numbered AS (
    SELECT *, count(*) FILTER (idle > 1800) OVER (PARTITION BY user_id ORDER BY search_time) AS nth
    FROM gaps
)
SELECT user_id, min(search_time) AS session_start, max(search_time) AS session_end,
       count(*) AS n_searches, count(DISTINCT query) AS n_queries
FROM numbered
GROUP BY user_id, nth
"""

TOP_QUERIES_PER_DAY = f"""
WITH demand AS (
    SELECT CAST(search_time AS DATE) AS search_date,
           translate(trim(query, ' '), {_TO_LOWER}) AS query,
           count(DISTINCT user_id) AS n_users, count(*) AS n_searches
    FROM ({PARSE_SEARCHES})
    GROUP BY 1, 2
)
SELECT search_date, CAST(row_number() OVER by_demand AS INTEGER) AS place,
       query, n_users, n_searches
FROM demand
WHERE query <> ''
WINDOW by_demand AS (PARTITION BY search_date ORDER BY n_users DESC, n_searches DESC, query)
QUALIFY place <= 10
"""

SITE_CLICK_REPORT = f"""
WITH clicks AS (
    SELECT *, CASE WHEN contains(url, '://') THEN url[strpos(url, '://') + 3:] ELSE url END AS rest
    FROM ({PARSE_SEARCHES})
)
SELECT translate(regexp_extract(rest, '^[^/?#:]*'), {_TO_LOWER}) AS host,
       count(*) AS n_clicks, count(DISTINCT user_id) AS n_users, avg(result_rank) AS mean_rank,
       count(*) FILTER (result_rank = 1 AND click_no = 1) / count(*) AS top_share
FROM clicks
GROUP BY host
"""
