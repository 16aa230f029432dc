"""DuckDB reference SQL for the streaming queries' results once all input is processed."""

from linemill.plans.carts.sql import KEPT_AFTER_PUTS
from linemill.plans.orders.sql import TOP_ORDERS
from linemill.plans.ratings.sql import VALID_RATINGS
from linemill.plans.searches.sql import CLEAN_LINES, PARSE_SEARCHES, SEARCH_SESSIONS
from linemill.plans.sql_parts import from_epoch
from linemill.plans.words.sql import TAG_COUNTS

STREAM_CLEAN_SEARCH_LOG = CLEAN_LINES

STREAM_WORD_COUNT = TAG_COUNTS

STREAM_HOURLY_USER_SEARCHES = f"""
SELECT user_id, date_trunc('hour', search_time) AS hour_start, count(*) AS n
FROM ({PARSE_SEARCHES})
GROUP BY user_id, hour_start
"""

STREAM_SEARCH_SESSIONS = f"SELECT * EXCLUDE (n_queries) FROM ({SEARCH_SESSIONS})"

STREAM_TOP_ORDERS = TOP_ORDERS

STREAM_RATINGS_INGEST = f"""
SELECT DISTINCT uid, movie, rate, time_stamp,
       strftime({from_epoch("time_stamp", 1000)}, '%Y') AS year
FROM ({VALID_RATINGS})
"""

STREAM_CELL_PUTS = f"SELECT * EXCLUDE (version) FROM ({KEPT_AFTER_PUTS})"
