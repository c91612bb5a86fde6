"""Reference SQL (DuckDB dialect) for the incremental-load jobs in ``loads``."""

from fleetlake.plans.tables_sql import with_tables

_ROWS_PER_PAIR = """
rows_per_pair AS (
  SELECT object_key, 'vehicle' AS table_name, count(*) AS n FROM vehicle_table_keyed GROUP BY ALL
  UNION ALL
  SELECT object_key, 'operating_period', count(*) FROM operating_period_table_keyed GROUP BY ALL
),
model_names AS (SELECT DISTINCT table_name FROM table_models)"""

INCREMENTAL_LOAD_SQL = with_tables("""
SELECT f.object_key, m.table_name, coalesce(r.n, 0) AS rows_added
FROM (SELECT DISTINCT object_key FROM feed_lines) f CROSS JOIN model_names m
LEFT JOIN rows_per_pair r ON r.object_key = f.object_key AND r.table_name = m.table_name
WHERE NOT EXISTS (SELECT 1 FROM load_log g WHERE g.object_key = f.object_key AND g.table_name = m.table_name)""",
                                   _ROWS_PER_PAIR)

RESUME_STOPPED_RUN_SQL = with_tables("""
SELECT h.object_key, m.table_name, coalesce(r.n, 0) AS rows_added
FROM (SELECT object_key FROM (SELECT DISTINCT object_key, table_name FROM load_log
                              WHERE table_name IN (SELECT table_name FROM model_names))
      GROUP BY object_key HAVING count(*) < (SELECT count(*) FROM model_names)) h
CROSS JOIN model_names m
LEFT JOIN rows_per_pair r ON r.object_key = h.object_key AND r.table_name = m.table_name
WHERE NOT EXISTS (SELECT 1 FROM load_log g WHERE g.object_key = h.object_key AND g.table_name = m.table_name)""",
                                     _ROWS_PER_PAIR)

DAILY_RUN_SQL = with_tables("""
SELECT m.table_name, count(f.object_key) AS files_loaded, coalesce(sum(coalesce(r.n, 0)), 0) AS rows_added
FROM model_names m
LEFT JOIN (
  SELECT f.object_key, m2.table_name
  FROM (SELECT object_key FROM landed_objects
        UNION SELECT substr(object_key, 6) FROM source_objects
        WHERE starts_with(object_key, 'data/2019-06-04') AND ends_with(object_key, '.json') AND size_bytes > 0) f
  CROSS JOIN model_names m2
  WHERE NOT EXISTS (SELECT 1 FROM load_log g WHERE g.object_key = f.object_key AND g.table_name = m2.table_name)
) f ON f.table_name = m.table_name
LEFT JOIN rows_per_pair r ON r.object_key = f.object_key AND r.table_name = m.table_name
GROUP BY m.table_name""", _ROWS_PER_PAIR)
