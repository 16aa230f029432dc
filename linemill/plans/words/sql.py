"""DuckDB reference SQL for the word queries."""

from linemill.plans.sql_parts import split, utf8_hash

_TAGS = split("'#'")
_WORDS = split("' '")

TAG_COUNTS = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({_TAGS}) AS word FROM tag_lines) GROUP BY word
"""

WORD_COUNT = f"""
SELECT word, n, CAST({utf8_hash("word")} % 3 AS INTEGER) AS shard FROM ({TAG_COUNTS})
"""

ROUTED_WORD_COUNT = f"""
SELECT word, count(*) AS n,
       CASE word WHEN 'Dear' THEN 0 WHEN 'Bear' THEN 1 WHEN 'River' THEN 2 WHEN 'Car' THEN 3
                 ELSE 4 END AS shard
FROM (SELECT unnest({_WORDS}) AS word FROM text_lines)
GROUP BY word
"""

MAP_RECORDS = f"""
SELECT line_id, CAST(generate_subscripts(words, 1) AS INTEGER) AS position, unnest(words) AS word
FROM (SELECT line_id, {_TAGS} AS words FROM tag_lines)
"""

INVERTED_INDEX = """
SELECT word, file_name, count(*) AS n, min(line_id) AS first_line_id,
       count(*) OVER (PARTITION BY word) AS n_files
FROM (SELECT line_id, file_name, unnest(string_split(line, ' ')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word, file_name
"""
