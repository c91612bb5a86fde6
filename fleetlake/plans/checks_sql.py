"""Reference SQL (DuckDB dialect) for the feed-quality and model-checking jobs in ``checks``."""

from __future__ import annotations

from fleetlake.plans.tables_sql import text_sql, ts_sql, with_tables

# Per envelope: its line, routing and whether the drop policies keep it.
_ROUTED = f"""
routed AS (
  SELECT object_key, line_no, {text_sql('on')} AS on_value,
         {ts_sql(text_sql('at'))} AS at_ts, {text_sql('at')} AS raw_at,
         {text_sql('event')} AS event, {text_sql('organization_id')} AS organization_id
  FROM envelopes
)"""

LOAD_QUALITY_COUNTS_SQL = with_tables("""
SELECT l.object_key, l.lines, l.blank, l.malformed, coalesce(e.envelopes, 0) AS envelopes,
       coalesce(e.vehicle_rows, 0) AS vehicle_rows, coalesce(e.period_rows, 0) AS period_rows,
       coalesce(e.dropped, 0) AS dropped, coalesce(e.unrouted, 0) AS unrouted
FROM (SELECT object_key, count(*) AS lines, count(*) FILTER (WHERE blank) AS blank,
             count(*) FILTER (WHERE NOT blank AND NOT valid) AS malformed
      FROM classified_lines GROUP BY object_key) l
LEFT JOIN (
  SELECT object_key, count(*) AS envelopes,
         count(*) FILTER (WHERE on_value = 'vehicle' AND kept) AS vehicle_rows,
         count(*) FILTER (WHERE on_value = 'operating_period' AND kept) AS period_rows,
         count(*) FILTER (WHERE on_value IN ('vehicle', 'operating_period') AND NOT kept) AS dropped,
         count(*) FILTER (WHERE on_value IS NULL OR on_value NOT IN ('vehicle', 'operating_period')) AS unrouted
  FROM (SELECT *, at_ts IS NOT NULL AND event IS NOT NULL AND organization_id IS NOT NULL AS kept FROM routed)
  GROUP BY object_key
) e USING (object_key)""", _ROUTED)

QUARANTINE_MALFORMED_LINES_SQL = with_tables("""
SELECT object_key, line_no, body FROM classified_lines
WHERE NOT blank AND NOT valid""")

QUARANTINE_REJECTED_ROWS_SQL = with_tables("""
SELECT object_key, line_no, table_name,
       list_sort(list_filter(['at', 'event', 'on', 'organization_id'], lambda c:
         (c = 'at' AND at_ts IS NULL) OR (c = 'event' AND event IS NULL) OR
         (c = 'organization_id' AND organization_id IS NULL))) AS null_columns,
       raw_at
FROM (SELECT *, on_value AS table_name FROM routed WHERE on_value IN ('vehicle', 'operating_period'))
WHERE at_ts IS NULL OR event IS NULL OR organization_id IS NULL""", _ROUTED)

UNROUTED_ENTITY_VALUES_SQL = with_tables("""
SELECT on_value, count(*) AS envelopes,
       (SELECT min(table_name) FROM table_models t
        WHERE lower(trim(t.table_name)) = lower(regexp_replace(r.on_value, '^\\s+|\\s+$', '', 'g'))) AS near_table
FROM routed r
WHERE on_value IS NULL OR on_value NOT IN (SELECT table_name FROM table_models)
GROUP BY on_value""", _ROUTED)

VALIDATE_TABLE_MODELS_SQL = """
WITH m AS (SELECT DISTINCT * FROM table_models),
codes AS (
  SELECT table_name, 'unknown_type' AS code FROM m
  WHERE data_type NOT IN ('TimeStampType', 'StringType', 'DoubleType', 'IntegerType', 'BooleanType', 'DateType')
  UNION ALL SELECT table_name, 'unknown_policy' FROM m
  WHERE null_policy IS NOT NULL AND null_policy NOT IN ('drop', 'replace')
  UNION ALL SELECT table_name, 'missing_replacement' FROM m WHERE null_policy = 'replace' AND replacement IS NULL
  UNION ALL SELECT table_name, 'duplicate_column' FROM m GROUP BY table_name, column_name HAVING count(*) > 1
  UNION ALL SELECT table_name, 'reserved_column' FROM m WHERE column_name IN ('day', 'minute')
  UNION ALL SELECT table_name, 'bad_positions' FROM m GROUP BY table_name
  HAVING list_sort(list(position)) <> range(1, count(*) + 1)
  UNION ALL SELECT table_name, 'bad_partition_source' FROM m GROUP BY table_name
  HAVING count(*) FILTER (WHERE column_name = partition_source AND data_type IN ('TimeStampType', 'DateType')) = 0
)
SELECT t.table_name, count(c.code) = 0 AS valid,
       coalesce(list_sort(list_distinct(list(c.code) FILTER (WHERE c.code IS NOT NULL))), []) AS problems
FROM (SELECT DISTINCT table_name FROM m) t LEFT JOIN codes c USING (table_name)
GROUP BY t.table_name"""

VALIDATE_MODEL_CHANGE_SQL = """
WITH cur AS (SELECT DISTINCT column_name, data_type FROM table_models WHERE table_name = 'vehicle'),
new AS (
  SELECT column_name, CASE WHEN column_name = 'location_lat' THEN 'StringType' ELSE data_type END AS data_type
  FROM cur WHERE column_name <> 'location_lng'
  UNION ALL SELECT 'battery', 'IntegerType'
)
SELECT coalesce(c.column_name, n.column_name) AS column_name,
       CASE WHEN c.column_name IS NULL THEN 'added' WHEN n.column_name IS NULL THEN 'removed'
            WHEN c.data_type <> n.data_type THEN 'type_changed' ELSE 'unchanged' END AS change,
       NOT (c.column_name IS NOT NULL AND n.column_name IS NOT NULL AND c.data_type <> n.data_type) AS accepted
FROM cur c FULL OUTER JOIN new n ON c.column_name = n.column_name"""

LOAD_WITH_QUALITY_GATE_SQL = f"""
SELECT object_key, units, lost, held, CASE WHEN held THEN 0 ELSE vehicle_rows END AS vehicle_rows,
       CASE WHEN held THEN 0 ELSE period_rows END AS period_rows
FROM (SELECT *, 100 * lost > 2 * units AS held
      FROM (SELECT *, envelopes + malformed AS units, dropped + malformed AS lost FROM ({LOAD_QUALITY_COUNTS_SQL})))"""

# The counts for the default proposal, column by column; columns it leaves alone stay at zero.
PREVIEW_MODEL_CHANGE_SQL = with_tables("""
SELECT m.table_name, m.column_name,
       CASE WHEN m.column_name <> 'data_id' THEN 0 WHEN m.table_name = 'vehicle' THEN v.renamed ELSE p.renamed END AS changed,
       CASE WHEN m.column_name = 'operation_start' THEN p.no_start WHEN m.column_name = 'operating_finish' THEN p.no_finish ELSE 0 END AS lost,
       CASE WHEN m.table_name = 'vehicle' AND m.column_name = 'event' THEN v.no_event ELSE 0 END AS gained
FROM (SELECT DISTINCT table_name, column_name FROM table_models) m,
     (SELECT count(*) FILTER (data_id = '' AND event IS NOT NULL) AS renamed, count(*) FILTER (event IS NULL) AS no_event
      FROM vehicle_cast WHERE "at" IS NOT NULL AND organization_id IS NOT NULL) v,
     (SELECT count(*) FILTER (data_id = '' AND operation_start IS NOT NULL AND operating_finish IS NOT NULL) AS renamed,
             count(*) FILTER (operation_start IS NULL) AS no_start, count(*) FILTER (operating_finish IS NULL) AS no_finish
      FROM period_cast WHERE "at" IS NOT NULL AND event IS NOT NULL AND organization_id IS NOT NULL) p""")
