"""DuckDB reference SQL for the cart queries."""

from linemill.plans.orders.sql import ORDERS
from linemill.plans.sql_parts import TAB, decode_utf8, integer, utf8_hash

_CELL = "row_key, family, qualifier"
_WRITE = f"{_CELL}, ts, seq, value"
_IS_NEWEST = f"row_number() OVER (PARTITION BY {_CELL} ORDER BY ts DESC, seq DESC) = 1"

_VERSIONS = f"""
SELECT {_WRITE} FROM cell_store
QUALIFY row_number() OVER (PARTITION BY {_CELL}, ts ORDER BY seq DESC) = 1
"""


def _kept(versions_sql: str) -> str:
    return f"""
    SELECT {_WRITE},
           CAST(row_number() OVER (PARTITION BY {_CELL} ORDER BY ts DESC) AS INTEGER) AS version
    FROM ({versions_sql}) JOIN cell_families USING (family)
    QUALIFY version <= max_versions
    """


CELLS_PUT = f"""
WITH writes AS (
    SELECT {_WRITE}, false AS is_put FROM cell_store
    UNION ALL
    SELECT {_WRITE}, true FROM cell_puts
    WHERE row_key <> '' AND family IN (SELECT family FROM cell_families)
      AND qualifier IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
)
SELECT {_WRITE} FROM writes
QUALIFY row_number() OVER (PARTITION BY {_CELL}, ts ORDER BY is_put DESC, seq DESC) = 1
"""

CELLS_PUT_PREVIEW = f"""
SELECT {_CELL}, o.ts AS old_ts, o.value AS old_value, n.ts AS new_ts, n.value AS new_value
FROM (SELECT * FROM ({CELLS_PUT}) QUALIFY {_IS_NEWEST}) n
LEFT JOIN (SELECT * FROM cell_store QUALIFY {_IS_NEWEST}) o USING ({_CELL})
WHERE n.value IS DISTINCT FROM o.value
"""

KEPT_AFTER_PUTS = _kept(CELLS_PUT)

CELLS_WRITE_AND_READ = f"""
SELECT row_key, version, ts, value
FROM ({KEPT_AFTER_PUTS})
WHERE family = 'col1' AND qualifier = 'oid' AND version <= 2
"""

CELLS_DELETE = f"""
SELECT * FROM ({_VERSIONS}) v
WHERE NOT EXISTS (
    FROM cell_deletes d LEFT JOIN cell_families f USING (family)
    WHERE d.row_key = v.row_key AND d.row_key <> '' AND v.ts <= d.ts AND CASE d.kind
        WHEN 'row' THEN true
        WHEN 'family' THEN f.family = v.family
        WHEN 'cell' THEN f.family = v.family AND d.qualifier = v.qualifier
        WHEN 'version' THEN f.family = v.family AND d.qualifier = v.qualifier AND d.ts = v.ts END
)
"""

CELLS_REGION_SCAN = f"""
SELECT len([p FOR p IN ['d', 'j', 'mk', 'ms', 's', 'w'] IF p <= row_key])::INTEGER AS region,
       {_WRITE}
FROM ({KEPT_AFTER_PUTS})
WHERE row_key >= 'ek' AND row_key < 'pa'
"""

CELLS_RETAIN = f"SELECT {_WRITE} FROM ({_kept(_VERSIONS)})"

CELLS_GET = f"""
SELECT g.get_id, k.row_key, k.family, k.qualifier, k.version, k.ts, k.value
FROM cell_gets g JOIN ({_kept(_VERSIONS)}) k ON k.row_key = g.row_key
WHERE coalesce(g.family = k.family, true) AND coalesce(g.qualifier = k.qualifier, true)
  AND k.version <= coalesce(g.versions, 1)
"""

CELLS_LATEST = f"""
WITH newest AS (SELECT * FROM cell_store QUALIFY {_IS_NEWEST})
SELECT row_key,
       max(text) FILTER (family = 'col1' AND qualifier = 'oid') AS oid,
       max(text) FILTER (family = 'col1' AND qualifier = 'status') AS status,
       max(text) FILTER (family = 'col2' AND qualifier = 'proid') AS proid,
       max(text) FILTER (family = 'col2' AND qualifier = 'qty') AS qty,
       max(text) FILTER (family = 'col2' AND qualifier = 'note') AS note
FROM (SELECT *, {decode_utf8("value")} AS text FROM newest)
GROUP BY row_key
"""

DECODE_CELLS = f"""
SELECT {_CELL}, ts, seq, {decode_utf8("value")} AS text, encode(text) = value AS is_exact
FROM (SELECT * FROM cell_store QUALIFY {_IS_NEWEST})
"""

CELLS_COLUMN_USAGE = f"""
SELECT family, qualifier, count(*) FILTER (NOT is_kept) AS stored_writes,
       CAST(sum(if(is_kept, 0, octet_length(value))) AS BIGINT) AS stored_bytes,
       count(*) FILTER (is_kept) AS kept_writes,
       CAST(sum(if(is_kept, octet_length(value), 0)) AS BIGINT) AS kept_bytes
FROM (
    SELECT {_WRITE}, false AS is_kept FROM cell_store UNION ALL SELECT *, true FROM ({CELLS_RETAIN})
)
GROUP BY family, qualifier
"""

CELLS_EXPORT = f"""
SELECT row_key, oid, proid, concat_ws({TAB}, row_key, oid, proid) AS line
FROM ({CELLS_LATEST})
WHERE oid IS NOT NULL AND proid IS NOT NULL
"""

CELLS_LOAD = f"""
WITH writes AS (
    SELECT user_id || '_' || product_id AS row_key, unnest(['col1', 'col1', 'col2']) AS family,
           unnest(['price', 'num', 'title']) AS qualifier, epoch_ms(order_time) AS ts,
           line_id AS seq, encode(unnest([f[4], f[5], title])) AS value
    FROM ({ORDERS})
)
SELECT * FROM writes
WHERE octet_length(value) > 0
QUALIFY row_number() OVER (PARTITION BY {_CELL}, ts ORDER BY seq DESC) = 1
"""

CELLS_COPY = f"""
SELECT {_WRITE} FROM cell_store
WHERE (family, qualifier) IN (('col1', 'oid'), ('col1', 'status'), ('col2', 'proid'))
QUALIFY {_IS_NEWEST}
"""

CELLS_SQL_VIEW = f"""
SELECT status, count(*) AS n_rows, count(DISTINCT proid) AS n_products,
       CAST(coalesce(sum({integer("qty")}), 0) AS BIGINT) AS units
FROM ({CELLS_LATEST})
GROUP BY status
"""

CELLS_AS_OF = (
    f"SELECT {_WRITE} FROM cell_store WHERE ts <= 1711929600000 QUALIFY {_IS_NEWEST}"
)

CELLS_CHANGE_FEED = f"""
SELECT {_CELL}, ts, lag(value) OVER (PARTITION BY {_CELL} ORDER BY ts) AS old_value,
       value AS new_value
FROM ({_VERSIONS})
QUALIFY old_value IS DISTINCT FROM new_value
"""

CELLS_ORDERS_RECONCILE = f"""
WITH carted AS (
    SELECT proid AS product_id, count(*) AS n FROM ({CELLS_LATEST})
    WHERE proid IS NOT NULL
    GROUP BY proid
), sold AS (
    SELECT product_id, count(*) AS n, sum(total_price) AS total FROM ({ORDERS}) GROUP BY product_id
)
SELECT product_id, coalesce(carted.n, 0) AS n_carts, coalesce(sold.n, 0) AS n_orders,
       coalesce(total, 0) AS revenue,
       CASE WHEN sold.n IS NULL THEN 'carts' WHEN carted.n IS NULL THEN 'orders'
            ELSE 'both' END AS found_in
FROM carted FULL JOIN sold USING (product_id)
"""

RANGE_SHARD = """
SELECT row_key,
       len([p FOR p IN ['d', 'j', 'mk', 'ms', 's', 'w'] IF p <= row_key])::INTEGER AS shard,
       n_writes
FROM (SELECT row_key, count(DISTINCT seq) AS n_writes FROM cell_store GROUP BY row_key)
"""

SALT_HOT_KEYS = f"""
WITH writes AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY row_key) >= count(*) OVER () AS is_hot
    FROM (SELECT DISTINCT seq, row_key FROM cell_store)
), salted AS (
    SELECT seq, row_key,
           CAST(if(is_hot, {utf8_hash("CAST(seq AS VARCHAR)")} % 16, 0) AS INTEGER) AS salt
    FROM writes
)
SELECT *, printf('%02d|', salt) || row_key AS salted_key FROM salted
"""
