"""DuckDB reference SQL for the rating queries."""

from linemill.plans.sql_parts import from_epoch, integer, utf16_hash

_DOCUMENTS = r"""
SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS document
FROM rating_json
"""

_KEYS = {"movie": "movie", "rate": "rate", "time_stamp": "timeStamp", "uid": "uid"}


def _extract_fields_sql(json_types: str) -> str:
    return ", ".join(
        f"CASE WHEN json_type(document, '$.{key}') IN ({json_types}) "
        f"THEN json_extract_string(document, '$.{key}') END AS {column}"
        for column, key in _KEYS.items()
    )


_STRING_OR_INTEGER = "'VARCHAR', 'BIGINT', 'UBIGINT'"
_STRING_OR_NUMBER = f"{_STRING_OR_INTEGER}, 'DOUBLE'"

_PARSED_RATINGS = f"""
SELECT line_id, file_name, {integer("movie")} AS movie, {integer("rate")} AS rate,
       {integer("time_stamp", "BIGINT")} AS time_stamp, uid
FROM (SELECT *, {_extract_fields_sql(_STRING_OR_NUMBER)} FROM ({_DOCUMENTS}))
WHERE line IS NOT NULL
"""

VALID_RATINGS = f"""
SELECT * FROM ({_PARSED_RATINGS})
WHERE movie IS NOT NULL AND time_stamp IS NOT NULL AND uid IS NOT NULL AND rate BETWEEN 1 AND 5
"""

PARSE_RATINGS = f"""
SELECT line_id, movie, rate, time_stamp, {from_epoch("time_stamp", 1)} AS rated_at, uid
FROM ({_PARSED_RATINGS})
"""

JSON_KEY_PROFILE = f"""
SELECT key, count(*) AS n_lines, min(line_id) AS first_line_id
FROM (SELECT line_id, unnest(list_distinct(json_keys(document))) AS key FROM ({_DOCUMENTS}))
GROUP BY key
"""

JSON_PATH_EXTRACT = f"""
SELECT line_id, document ->> '$.uid' AS uid, document ->> '$.client.os' AS client_os,
       document ->> '$.client.build' AS client_build, document ->> '$.tags[0]' AS first_tag,
       document ->> '$.timestamp' AS lower_stamp
FROM ({_DOCUMENTS})
WHERE line IS NOT NULL
"""

RATINGS_SQL_FUNCTION = (
    f"SELECT line_id, {_extract_fields_sql(_STRING_OR_INTEGER)} FROM ({_DOCUMENTS})"
)

SQL_TABLE_FUNCTION = f"""
SELECT line_id, CAST(position AS INTEGER) AS position, element ->> '$' AS tag
FROM (
    SELECT line_id, unnest(tags) AS element, generate_subscripts(tags, 1) AS position
    FROM (SELECT line_id, json_extract(document, '$.tags[*]') AS tags FROM ({_DOCUMENTS}))
)
WHERE json_type(element) = 'VARCHAR'
"""

_EXPORT_COLUMNS = ", ".join(
    rf"coalesce(CAST({column} AS VARCHAR), '\N')"
    for column in ("movie", "rate", "rated_at", "uid")
)

# Values are not escaped, so a line break inside a uid splits the record across output lines.
EXPORT_DIRECTORY = rf"""
SELECT unnest(regexp_split_to_array(record || chr(10), '\r\n?|\n')[:-2]) AS line
FROM (SELECT concat_ws(',', {_EXPORT_COLUMNS}) AS record FROM ({PARSE_RATINGS}))
"""

RATINGS_JSON_TO_WAREHOUSE = f"""
SELECT movie, rate, rated_at, uid, '1970' AS year FROM ({PARSE_RATINGS})
"""

DYNAMIC_PARTITION_INSERT = f"""
SELECT movie, rate, {from_epoch("time_stamp", 1000)} AS rated_at, uid,
       strftime(rated_at, '%Y') AS year
FROM ({_PARSED_RATINGS})
"""

RATINGS_UPSERT = f"""
SELECT uid, movie, rate, time_stamp, line_id
FROM ({VALID_RATINGS})
QUALIFY row_number() OVER (PARTITION BY uid, movie ORDER BY time_stamp DESC, line_id DESC) = 1
"""

MERGE_PARTIALS = f"""
SELECT movie, count(DISTINCT file_name) AS n_partials, CAST(sum(rate) AS BIGINT) AS total,
       count(*) AS n, avg(rate) AS mean
FROM ({VALID_RATINGS})
GROUP BY movie
"""

BUCKET_SAMPLE = f"""
SELECT line_id, uid, movie, rate, time_stamp
FROM ({VALID_RATINGS})
WHERE {utf16_hash("uid")} % 3 = 0
"""

BUCKETED_RATING_DEVIATION = f"""
SELECT line_id, uid, movie, rate, count(*) OVER by_user AS user_ratings,
       avg(rate) OVER by_user AS user_mean, rate - avg(rate) OVER by_user AS deviation
FROM ({VALID_RATINGS})
WINDOW by_user AS (PARTITION BY uid)
"""

MOVIE_RATING_SUMMARY = f"""
SELECT movie, count(*) AS n_ratings, avg(rate) AS mean_rate, stddev_samp(rate) AS stddev_rate,
       [count(*) FILTER (rate = 1), count(*) FILTER (rate = 2), count(*) FILTER (rate = 3),
        count(*) FILTER (rate = 4), count(*) FILTER (rate = 5)] AS histogram
FROM ({RATINGS_UPSERT})
GROUP BY movie
"""
