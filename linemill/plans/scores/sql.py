"""DuckDB reference SQL for the score queries."""

from linemill.plans.sql_parts import TAB, integer

SCORE_PARTITION_REPAIR = rf"""
SELECT exam_month, nullif(nullif(f[1], ''), '\N') AS student_id,
       nullif(nullif(f[2], ''), '\N') AS course_id, {integer("f[3]")} AS score
FROM (SELECT *, string_split(line, {TAB}) AS f FROM score_lines)
WHERE trim(line, ' ' || {TAB}) <> ''
"""

_SCORES = f"""
SELECT * FROM ({SCORE_PARTITION_REPAIR})
WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND score IS NOT NULL
"""

BEST_SCORE_PER_COURSE = f"""
SELECT student_id, course_id, score, exam_month
FROM ({_SCORES})
QUALIFY row_number() OVER (PARTITION BY student_id, course_id ORDER BY score DESC, exam_month) = 1
"""

GROUP_VALUES = f"""
SELECT student_id, list(score ORDER BY score) AS scores, count(*) AS n
FROM ({_SCORES})
GROUP BY student_id
"""

COURSE_SCORE_RANKS = f"""
SELECT course_id, student_id, score,
       rank() OVER (PARTITION BY course_id ORDER BY score DESC) AS score_rank,
       cume_dist() OVER (PARTITION BY course_id ORDER BY score) AS share_at_or_below,
       avg(score) OVER (PARTITION BY course_id) AS course_mean
FROM ({BEST_SCORE_PER_COURSE})
"""

STUDENT_REPORT_CARD = f"""
SELECT student_id,
       max(score) FILTER (course_id = '01') AS score_01,
       max(score) FILTER (course_id = '02') AS score_02,
       max(score) FILTER (course_id = '03') AS score_03,
       CAST(3 - count(*) FILTER (course_id IN ('01', '02', '03')) AS INTEGER) AS n_missing,
       count(*) AS n_courses, avg(score) AS mean_score
FROM ({BEST_SCORE_PER_COURSE})
GROUP BY student_id
"""
