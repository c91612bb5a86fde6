"""Reference SQL (DuckDB dialect) for the tables the transform builds.

These statements restate, over the input tables registered as views, what the
Spark jobs compute.  Tests run both and compare the rows.  They use DuckDB's
JSON functions and share nothing with the Spark code.

The fragments compose: ``with_tables(select)`` prefixes a query with CTEs
named ``envelopes``, ``vehicle_table`` and ``operating_period_table``.
"""

from __future__ import annotations


def ts_sql(expr: str) -> str:
    """ISO-8601 text to a UTC timestamp: offsets converted, no offset read as UTC, else null."""
    return (f"(CASE WHEN regexp_matches({expr}, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') "
            f"THEN timezone('UTC', try_cast({expr} AS TIMESTAMPTZ)) "
            f"ELSE try_cast({expr} AS TIMESTAMP) END)")


def text_sql(path: str) -> str:
    """A JSON path of ``env`` as text (numbers and literals as their text)."""
    return f"json_extract_string(env, '$.{path}')"


# Lines that are JSON objects, or arrays of objects, give envelopes; blank and
# malformed lines give none.
ENVELOPES_SQL = """
classified_lines AS (
  SELECT *, CASE WHEN json_kind = 'OBJECT' THEN true
                 WHEN json_kind = 'ARRAY' THEN coalesce(list_bool_and(list_transform(
                   json_extract(body::JSON, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)
                 ELSE false END AS valid
  FROM (SELECT object_key, line_no, body,
               regexp_full_match(body, '\\s*') AS blank,
               CASE WHEN json_valid(body) THEN json_type(body::JSON) END AS json_kind
        FROM feed_lines)
),
envelopes AS (
  SELECT object_key, line_no, body::JSON AS env
  FROM classified_lines WHERE NOT blank AND json_kind = 'OBJECT'
  UNION ALL
  SELECT object_key, line_no, unnest(json_extract(body::JSON, '$[*]')) AS env
  FROM classified_lines
  WHERE NOT blank AND json_kind = 'ARRAY' AND valid
)"""


def vehicle_table_sql(discriminator: str = "on", names: tuple[str, ...] = ("vehicle",), empty_id: str = "' '") -> str:
    """The vehicle columns of all envelopes whose ``discriminator`` is one of ``names``; ``empty_id`` replaces an empty id."""
    listed = ", ".join(f"'{name}'" for name in names)
    return f"""
vehicle_cast AS (
  SELECT object_key, line_no,
         {ts_sql(text_sql('at'))} AS "at",
         {text_sql('event')} AS event,
         {text_sql('data.id')} AS data_id,
         {ts_sql(text_sql('data.location.at'))} AS location_at,
         try_cast({text_sql('data.location.lat')} AS DOUBLE) AS location_lat,
         try_cast({text_sql('data.location.lng')} AS DOUBLE) AS location_lng,
         {text_sql('on')} AS "on",
         {text_sql('organization_id')} AS organization_id,
         {text_sql('data.battery')} AS battery_text
  FROM envelopes WHERE {text_sql(discriminator)} IN ({listed})
),
vehicle_table_keyed AS (
  SELECT object_key, line_no, "at", event,
         CASE WHEN data_id = '' THEN {empty_id} ELSE data_id END AS data_id,
         location_at, location_lat, location_lng, "on", organization_id,
         CAST(dayofmonth("at") AS INTEGER) AS day, CAST(minute("at") AS INTEGER) AS minute, battery_text
  FROM vehicle_cast
  WHERE "at" IS NOT NULL AND event IS NOT NULL AND "on" IS NOT NULL AND organization_id IS NOT NULL
),
vehicle_table AS (
  SELECT "at", event, data_id, location_at, location_lat, location_lng, "on", organization_id, day, minute
  FROM vehicle_table_keyed
)"""


OPERATING_PERIOD_TABLE_SQL = f"""
period_cast AS (
  SELECT object_key, line_no,
         {ts_sql(text_sql('at'))} AS "at",
         {text_sql('event')} AS event,
         {text_sql('data.id')} AS data_id,
         {ts_sql(text_sql('data.start'))} AS operation_start,
         {ts_sql(text_sql('data.finish'))} AS operating_finish,
         {text_sql('on')} AS "on",
         {text_sql('organization_id')} AS organization_id
  FROM envelopes WHERE {text_sql('on')} = 'operating_period'
),
operating_period_table_keyed AS (
  SELECT object_key, line_no, "at", event,
         CASE WHEN data_id = '' THEN ' ' ELSE data_id END AS data_id,
         operation_start, operating_finish, "on", organization_id,
         CAST(dayofmonth("at") AS INTEGER) AS day, CAST(minute("at") AS INTEGER) AS minute
  FROM period_cast
  WHERE "at" IS NOT NULL AND event IS NOT NULL AND "on" IS NOT NULL AND organization_id IS NOT NULL
),
operating_period_table AS (
  SELECT "at", event, data_id, operation_start, operating_finish, "on", organization_id, day, minute
  FROM operating_period_table_keyed
)"""


def with_tables(select: str, *extra_ctes: str) -> str:
    """``select`` preceded by the envelope and table CTEs (and any ``extra_ctes``)."""
    ctes = [ENVELOPES_SQL, vehicle_table_sql(), OPERATING_PERIOD_TABLE_SQL, *extra_ctes]
    return "WITH " + ",".join(ctes) + "\n" + select


VEHICLE_TABLE_REFERENCE_SQL = with_tables("SELECT * FROM vehicle_table")
OPERATING_PERIOD_TABLE_REFERENCE_SQL = with_tables("SELECT * FROM operating_period_table")


# --- table jobs -------------------------------------------------------------

ONE_DAY_EVENTS_SQL = with_tables("""
SELECT * FROM vehicle_table
WHERE "at" >= TIMESTAMP '2019-06-03 00:00:00' AND "at" < TIMESTAMP '2019-06-04 00:00:00'""")

# Rows and distinct (day, minute) partitions of each shipped table.
TABLE_STATS_SQL = with_tables("""
SELECT 'vehicle' AS table_name, count(*) AS rows, count(DISTINCT (day, minute)) AS partitions FROM vehicle_table
UNION ALL
SELECT 'operating_period', count(*), count(DISTINCT (day, minute)) FROM operating_period_table""")

TRANSFORM_RAW_ZONE_SQL = TABLE_STATS_SQL
REBUILD_TABLES_SQL = TABLE_STATS_SQL

REFRESH_PARTITIONS_SQL = with_tables("""
SELECT 'vehicle_table' AS table_name, day, minute, count(*) AS rows FROM vehicle_table GROUP BY ALL
UNION ALL
SELECT 'operating_period_table', day, minute, count(*) FROM operating_period_table GROUP BY ALL""")

REGISTER_TABLES_SQL = """
WITH cols AS (
  SELECT DISTINCT table_name, position, column_name, data_type FROM table_models
)
SELECT table_name, column_name,
       CASE data_type WHEN 'TimeStampType' THEN 'timestamp' WHEN 'StringType' THEN 'string'
                      WHEN 'DoubleType' THEN 'double' WHEN 'IntegerType' THEN 'int'
                      WHEN 'BooleanType' THEN 'boolean' WHEN 'DateType' THEN 'date' END AS data_type,
       false AS is_partition
FROM cols
UNION ALL
SELECT table_name, unnest(['day', 'minute']), 'int', true FROM (SELECT DISTINCT table_name FROM table_models)"""

EXPORT_TABLE_FORMATS_SQL = VEHICLE_TABLE_REFERENCE_SQL

DEPOT_TABLE_SQL = with_tables(f"""
SELECT "at", event, CASE WHEN data_id = '' THEN ' ' ELSE data_id END AS data_id, "on", organization_id,
       CAST(dayofmonth("at") AS INTEGER) AS day, CAST(minute("at") AS INTEGER) AS minute
FROM (SELECT {ts_sql(text_sql('at'))} AS "at", {text_sql('event')} AS event, {text_sql('data.id')} AS data_id,
             {text_sql('on')} AS "on", {text_sql('organization_id')} AS organization_id
      FROM envelopes WHERE {text_sql('on')} = 'depot')
WHERE "at" IS NOT NULL AND event IS NOT NULL AND "on" IS NOT NULL AND organization_id IS NOT NULL""")

EVOLVE_MODEL_COLUMNS_SQL = with_tables("""
SELECT "at", event, data_id, location_at, location_lat, location_lng, "on", organization_id,
       CASE WHEN object_key IN (SELECT object_key FROM load_log WHERE table_name = 'vehicle') THEN NULL
            WHEN regexp_full_match(trim(battery_text), '[+-]?[0-9]+') THEN try_cast(trim(battery_text) AS INTEGER)
       END AS battery,
       day, minute
FROM vehicle_table_keyed""")

SQL_OVER_TABLES_SQL = with_tables("""
SELECT coalesce(v.organization_id, p.organization_id) AS organization_id,
       coalesce(vehicle_events, 0) AS vehicle_events, coalesce(vehicles, 0) AS vehicles,
       coalesce(positions, 0) AS positions, coalesce(period_events, 0) AS period_events,
       coalesce(period_hours, 0.0) AS period_hours
FROM (SELECT organization_id, count(*) AS vehicle_events,
             count(DISTINCT CASE WHEN trim(data_id) <> '' THEN data_id END) AS vehicles,
             count(*) FILTER (WHERE event = 'update' AND location_lat IS NOT NULL) AS positions
      FROM vehicle_table GROUP BY organization_id) v
FULL OUTER JOIN
     (SELECT organization_id, count(*) AS period_events,
             sum(CASE WHEN operating_finish > operation_start
                      THEN epoch_us(operating_finish - operation_start) / 3.6e9 END) AS period_hours
      FROM operating_period_table GROUP BY organization_id) p
  ON v.organization_id = p.organization_id""")
