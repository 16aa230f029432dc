"""DuckDB reference SQL for the staff queries."""

from linemill.plans.sql_parts import integer, split

_STAFF = f"""
SELECT line_id, f[1] AS name, {integer("f[2]")} AS age, {integer("f[3]")} AS salary
FROM (SELECT line_id, {split()} AS f FROM salary_lines)
WHERE age IS NOT NULL AND salary IS NOT NULL
"""

SALARY_SECONDARY_SORT = f"""
SELECT row_number() OVER (ORDER BY salary DESC, age) AS position, min(name) AS name, age, salary
FROM ({_STAFF})
GROUP BY salary, age
"""

SALARY_GLOBAL_SORT = f"""
SELECT row_number() OVER (ORDER BY salary DESC, age, name, line_id) AS position, * FROM ({_STAFF})
"""

SALARY_PERCENTILES_BY_AGE = f"""
SELECT age, n, mean_salary, ladder[(n + 3) // 4] AS p25, ladder[(n + 1) // 2] AS p50,
       ladder[(3 * n + 3) // 4] AS p75
FROM (
    SELECT age, count(*) AS n, avg(salary) AS mean_salary, list(salary ORDER BY salary) AS ladder
    FROM ({_STAFF})
    GROUP BY age
)
"""
