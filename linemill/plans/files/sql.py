"""DuckDB reference SQL for the file queries."""

OFFSET_SORTED_LINES = """
SELECT CAST(sum(strlen(line) + 1) OVER (PARTITION BY file_name ORDER BY line_id) AS BIGINT)
           - strlen(line) - 1 AS byte_offset,
       line
FROM text_lines
WHERE line IS NOT NULL
"""

ARCHIVE_TEXT_FILES = """
SELECT row_number() OVER (ORDER BY file_name, line_id) AS line_id, file_name, line
FROM text_lines
WHERE line IS NOT NULL
"""

COMPACT_FILES = "SELECT line FROM tag_lines WHERE line IS NOT NULL"

SEQUENCE_FILE_IO = "SELECT line_id, line FROM text_lines WHERE line IS NOT NULL"

SEQUENCE_FILE_COLLECTIONS = """
SELECT *, [len([w FOR w IN words IF w = key])::INTEGER FOR key IN map_keys] AS map_values
FROM (
    SELECT *, list_sort(list_distinct(words)) AS map_keys
    FROM (
        SELECT line_id, [w FOR w IN string_split(line, '#') IF w <> ''] AS words
        FROM tag_lines
        WHERE line IS NOT NULL
    )
)
"""
