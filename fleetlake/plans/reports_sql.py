"""Reference SQL (DuckDB dialect) for the report jobs in ``reports``.

Each constant states over the input tables, registered as views under their
names, what one report returns.  Tests run the Spark job and the statement and
compare the rows.
"""

from __future__ import annotations

from fleetlake.plans.tables_sql import with_tables

# A usable vehicle id: not null and not only white space.
_VID = "(data_id IS NOT NULL AND NOT regexp_full_match(data_id, '\\s*'))"

_HAVERSINE = ("2 * 6371.0 * asin(sqrt(pow(sin((radians(b_lat) - radians(a_lat)) / 2), 2) + "
              "cos(radians(a_lat)) * cos(radians(b_lat)) * pow(sin((radians(b_lng) - radians(a_lng)) / 2), 2)))")

_POSITIONS = f"""
positions_all AS (
  SELECT data_id, location_at, location_lat, location_lng, "at", organization_id
  FROM vehicle_table
  WHERE event = 'update' AND {_VID} AND location_at IS NOT NULL
    AND location_lat IS NOT NULL AND location_lng IS NOT NULL
    AND location_lat BETWEEN -90 AND 90 AND location_lng BETWEEN -180 AND 180
    AND NOT (location_lat = 0 AND location_lng = 0)
),
positions AS (
  SELECT DISTINCT data_id, location_at, location_lat, location_lng FROM positions_all
),
ordered_positions AS (
  SELECT data_id, location_at, location_lat, location_lng,
         lag(location_at) OVER w AS prev_at, lag(location_lat) OVER w AS prev_lat,
         lag(location_lng) OVER w AS prev_lng
  FROM positions
  WINDOW w AS (PARTITION BY data_id ORDER BY location_at, location_lat, location_lng)
)"""

DAILY_FLEET_ACTIVITY_SQL = with_tables(f"""
SELECT CAST("at" AS DATE) AS event_date, organization_id, event, count(*) AS rows,
       count(DISTINCT CASE WHEN {_VID} THEN data_id END) AS vehicles,
       count(location_lat) AS with_lat
FROM vehicle_table GROUP BY ALL""")

HOURLY_EVENT_COUNTS_SQL = with_tables("""
SELECT date_trunc('hour', "at") AS hour, table_name, event, count(*) AS rows FROM (
  SELECT "at", event, 'vehicle_table' AS table_name FROM vehicle_table
  UNION ALL SELECT "at", event, 'operating_period_table' FROM operating_period_table
) GROUP BY ALL""")

ORG_ACTIVITY_ROLLUP_SQL = with_tables("""
SELECT organization_id, event_date, event,
       CAST(CASE grouping(organization_id, event_date, event) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END
            AS INTEGER) AS level,
       count(*) AS rows
FROM (SELECT organization_id, CAST("at" AS DATE) AS event_date, event FROM vehicle_table)
GROUP BY ROLLUP (organization_id, event_date, event)""")

ACTIVE_VEHICLES_DAILY_SQL = with_tables(f"""
SELECT organization_id, CAST("at" AS DATE) AS event_date, count(DISTINCT data_id) AS active, count(*) AS positions
FROM vehicle_table
WHERE event = 'update' AND location_lat IS NOT NULL AND location_lng IS NOT NULL AND {_VID}
GROUP BY ALL""")

TOP_VEHICLES_BY_UPDATES_SQL = with_tables(f"""
SELECT organization_id, CAST(rank AS INTEGER) AS rank, data_id, updates FROM (
  SELECT organization_id, data_id, updates,
         row_number() OVER (PARTITION BY organization_id ORDER BY updates DESC, data_id COLLATE C ASC) AS rank
  FROM (SELECT organization_id, data_id, count(*) AS updates FROM vehicle_table
        WHERE event = 'update' AND {_VID} GROUP BY ALL)
) WHERE rank <= 3""")

VEHICLE_LIFECYCLE_SQL = with_tables(f"""
SELECT data_id,
       min(CASE WHEN event = 'register' THEN "at" END) AS first_register,
       max(CASE WHEN event = 'deregister' THEN "at" END) AS last_deregister,
       count(*) FILTER (WHERE event = 'update') AS updates,
       min("at") AS first_seen, max("at") AS last_seen,
       count(DISTINCT organization_id) AS orgs
FROM vehicle_table WHERE {_VID} GROUP BY data_id""")

FLEET_SIZE_DAILY_SQL = with_tables(f"""
SELECT o.organization_id, CAST(d.d AS DATE) AS d,
       count(DISTINCT CASE WHEN v.event = 'register' AND v."at" < d.d + INTERVAL 1 DAY THEN v.data_id END) AS registered,
       count(DISTINCT CASE WHEN v.event = 'deregister' AND v."at" < d.d + INTERVAL 1 DAY THEN v.data_id END) AS deregistered,
       registered - deregistered AS fleet
FROM (SELECT DISTINCT organization_id FROM vehicle_table
      WHERE {_VID} AND event IN ('register', 'deregister')) o
CROSS JOIN (SELECT unnest(generate_series(DATE '2019-06-01', DATE '2019-06-07', INTERVAL 1 DAY)) AS d) d
LEFT JOIN (SELECT * FROM vehicle_table WHERE {_VID} AND event IN ('register', 'deregister')) v
  ON v.organization_id = o.organization_id
GROUP BY o.organization_id, d.d""")

DEDUPE_VEHICLE_EVENTS_SQL = with_tables("""
SELECT "at", event, data_id, location_at, location_lat, location_lng, "on", organization_id, day, minute,
       count(*) AS copies
FROM vehicle_table GROUP BY ALL""")

LATE_EVENT_REPORT_SQL = with_tables("""
SELECT CAST(substr(object_key, 1, 10) AS DATE) AS file_date, CAST("at" AS DATE) AS event_date,
       CAST(CAST(substr(object_key, 1, 10) AS DATE) - CAST("at" AS DATE) AS INTEGER) AS days_late,
       count(*) AS rows
FROM (SELECT object_key, "at" FROM vehicle_table_keyed UNION ALL SELECT object_key, "at" FROM operating_period_table_keyed)
GROUP BY ALL""")

PARTITION_COLLISION_REPORT_SQL = with_tables("""
SELECT table_name, day, minute, count(DISTINCT date_trunc('month', "at")) AS months, count(*) AS rows,
       min("at") AS first_at, max("at") AS last_at
FROM (SELECT 'vehicle_table' AS table_name, day, minute, "at" FROM vehicle_table
      UNION ALL SELECT 'operating_period_table', day, minute, "at" FROM operating_period_table)
GROUP BY ALL HAVING count(DISTINCT date_trunc('month', "at")) > 1""")

ORG_ID_VARIANTS_SQL = with_tables("""
SELECT normalized, variant, rows FROM org_variants
WHERE normalized <> '' AND normalized IN (SELECT normalized FROM org_variants GROUP BY normalized HAVING count(*) >= 2)""",
"""
org_ids AS (
  SELECT organization_id FROM vehicle_table UNION ALL SELECT organization_id FROM operating_period_table
),
org_variants AS (
  SELECT lower(regexp_replace(organization_id, '^\\s+|\\s+$', '', 'g')) AS normalized,
         organization_id AS variant, count(*) AS rows
  FROM org_ids GROUP BY ALL
)""")

LAST_KNOWN_POSITION_SQL = with_tables(f"""
SELECT data_id, organization_id, location_at, location_lat, location_lng, "at" FROM (
  SELECT *, row_number() OVER (PARTITION BY data_id ORDER BY location_at DESC, "at" DESC,
         location_lat DESC NULLS LAST, location_lng DESC NULLS LAST, organization_id COLLATE C ASC) AS rn
  FROM vehicle_table WHERE event = 'update' AND location_at IS NOT NULL AND {_VID}
) WHERE rn = 1""")

POSITION_ASOF_SNAPSHOT_SQL = with_tables("""
SELECT data_id, organization_id, location_at, location_lat, location_lng,
       CAST(floor(epoch_us(TIMESTAMP '2019-06-04 12:00:00' - location_at) / 1e6) AS BIGINT) AS age_seconds FROM (
  SELECT *, row_number() OVER (PARTITION BY data_id ORDER BY location_at DESC, "at" DESC,
         location_lat DESC, location_lng DESC, organization_id COLLATE C ASC) AS rn
  FROM positions_all WHERE location_at <= TIMESTAMP '2019-06-04 12:00:00'
) WHERE rn = 1""", _POSITIONS)

VEHICLE_DAILY_DISTANCE_SQL = with_tables(f"""
SELECT data_id, CAST(location_at AS DATE) AS track_date, count(*) AS points,
       coalesce(sum(CASE WHEN prev_at IS NOT NULL AND CAST(prev_at AS DATE) = CAST(location_at AS DATE)
                THEN {_HAVERSINE.replace('a_lat', 'prev_lat').replace('a_lng', 'prev_lng').replace('b_lat', 'location_lat').replace('b_lng', 'location_lng')} END), 0.0) AS km
FROM ordered_positions GROUP BY ALL""", _POSITIONS)

SPEED_OUTLIERS_SQL = with_tables(f"""
SELECT data_id, from_at, to_at, km, km / hours AS kmh FROM (
  SELECT data_id, prev_at AS from_at, location_at AS to_at,
         {_HAVERSINE.replace('a_lat', 'prev_lat').replace('a_lng', 'prev_lng').replace('b_lat', 'location_lat').replace('b_lng', 'location_lng')} AS km,
         epoch_us(location_at - prev_at) / 3.6e9 AS hours
  FROM ordered_positions WHERE prev_at IS NOT NULL AND location_at > prev_at
) WHERE km / hours > 200""", _POSITIONS)

REPORTING_GAPS_SQL = with_tables("""
SELECT data_id, min(location_at) AS session_start, max(location_at) AS session_end, count(*) AS points FROM (
  SELECT *, sum(CASE WHEN prev_at IS NULL OR epoch_us(location_at - prev_at) > 600000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY data_id ORDER BY location_at, location_lat, location_lng
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM ordered_positions
) GROUP BY data_id, session""", _POSITIONS)

GEO_GRID_HEATMAP_SQL = with_tables("""
SELECT date_trunc('hour', location_at) AS hour,
       CAST(floor(location_lat * 100) AS BIGINT) AS cell_y, CAST(floor(location_lng * 100) AS BIGINT) AS cell_x,
       count(*) AS reports, count(DISTINCT data_id) AS vehicles
FROM positions_all GROUP BY ALL""", _POSITIONS)

_LAGS = """
lags AS (
  SELECT organization_id, epoch_us("at" - location_at) / 1e6 AS lag
  FROM vehicle_table WHERE event = 'update' AND "at" IS NOT NULL AND location_at IS NOT NULL
)"""

LOCATION_LAG_PERCENTILES_SQL = with_tables("""
SELECT organization_id, n,
       min(lag) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50,
       min(lag) FILTER (WHERE rn >= (90 * n + 99) // 100) AS p90,
       min(lag) FILTER (WHERE rn >= (99 * n + 99) // 100) AS p99
FROM (SELECT organization_id, lag, row_number() OVER (PARTITION BY organization_id ORDER BY lag) AS rn,
             count(*) OVER (PARTITION BY organization_id) AS n FROM lags)
GROUP BY organization_id, n""", _LAGS)

BATTERY_READINGS_SQL = with_tables("""
SELECT json_extract_string(env, '$.data.id') AS data_id,
       (CASE WHEN regexp_matches(json_extract_string(env, '$.at'), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$')
             THEN timezone('UTC', try_cast(json_extract_string(env, '$.at') AS TIMESTAMPTZ))
             ELSE try_cast(json_extract_string(env, '$.at') AS TIMESTAMP) END) AS "at",
       json_extract_string(env, '$.data.battery') AS battery_text,
       CASE WHEN regexp_full_match(trim(json_extract_string(env, '$.data.battery')), '[+-]?[0-9]+')
            THEN try_cast(trim(json_extract_string(env, '$.data.battery')) AS INTEGER) END AS battery
FROM envelopes
WHERE json_extract_string(env, '$.on') = 'vehicle' AND json_type(env, '$.data') = 'OBJECT'
  AND json_extract_string(env, '$.data.battery') IS NOT NULL""")

CHARGING_FLAGS_SQL = with_tables("""
SELECT json_extract_string(env, '$.data.id') AS data_id,
       (CASE WHEN regexp_matches(json_extract_string(env, '$.at'), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$')
             THEN timezone('UTC', try_cast(json_extract_string(env, '$.at') AS TIMESTAMPTZ))
             ELSE try_cast(json_extract_string(env, '$.at') AS TIMESTAMP) END) AS "at",
       json_extract_string(env, '$.data.charging') AS charging_text,
       CASE WHEN lower(trim(json_extract_string(env, '$.data.charging'))) IN ('t', 'true', 'y', 'yes', '1') THEN true
            WHEN lower(trim(json_extract_string(env, '$.data.charging'))) IN ('f', 'false', 'n', 'no', '0') THEN false
       END AS charging
FROM envelopes
WHERE json_extract_string(env, '$.on') = 'vehicle' AND json_type(env, '$.data') = 'OBJECT'
  AND json_extract_string(env, '$.data.charging') IS NOT NULL""")

LICENSE_DATES_SQL = with_tables("""
SELECT data_id, event, licensed_text,
       CASE WHEN regexp_full_match(licensed_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?')
                 THEN try_strptime(substr(licensed_text, 1, 10), '%Y-%m-%d')::DATE
            WHEN regexp_full_match(licensed_text, '[0-9]{4}-[0-9]{2}')
                 THEN try_strptime(licensed_text || '-01', '%Y-%m-%d')::DATE
            WHEN regexp_full_match(licensed_text, '[0-9]{4}')
                 THEN try_strptime(licensed_text || '-01-01', '%Y-%m-%d')::DATE
       END AS licensed_on
FROM (SELECT json_extract_string(env, '$.data.id') AS data_id, json_extract_string(env, '$.event') AS event,
             json_extract_string(env, '$.data.licensed_on') AS licensed_text
      FROM envelopes
      WHERE json_extract_string(env, '$.on') = 'vehicle' AND json_type(env, '$.data') = 'OBJECT'
        AND json_extract_string(env, '$.data.licensed_on') IS NOT NULL)""")

BATTERY_DAILY_SUMMARY_SQL = f"""
WITH readings AS ({BATTERY_READINGS_SQL})
SELECT data_id, CAST("at" AS DATE) AS event_date, count(*) AS readings, min(battery) AS min_battery,
       max(battery) AS max_battery, avg(battery) AS avg_battery
FROM readings WHERE battery IS NOT NULL AND "at" IS NOT NULL AND {_VID}
GROUP BY ALL"""

_CURRENT = f"""
current_periods AS (
  SELECT data_id, organization_id, operation_start, operating_finish, "at", versions FROM (
    SELECT *, row_number() OVER (PARTITION BY data_id ORDER BY "at" DESC, operating_finish DESC NULLS LAST,
             operation_start DESC NULLS LAST, organization_id COLLATE C ASC, event COLLATE C ASC) AS rn,
           count(*) OVER (PARTITION BY data_id) AS versions
    FROM operating_period_table WHERE {_VID}
  ) WHERE rn = 1
),
intervals AS (
  SELECT * FROM current_periods
  WHERE operation_start IS NOT NULL AND operating_finish IS NOT NULL AND operating_finish > operation_start
)"""

CURRENT_OPERATING_PERIODS_SQL = with_tables("SELECT * FROM current_periods", _CURRENT)

OVERLAPPING_OPERATING_PERIODS_SQL = with_tables("""
SELECT a.organization_id, a.data_id AS first_id, b.data_id AS second_id,
       greatest(a.operation_start, b.operation_start) AS overlap_start,
       least(a.operating_finish, b.operating_finish) AS overlap_end
FROM intervals a JOIN intervals b
  ON a.organization_id = b.organization_id AND a.data_id COLLATE C < b.data_id COLLATE C
 AND a.operation_start < b.operating_finish AND b.operation_start < a.operating_finish""", _CURRENT)

INVALID_OPERATING_PERIODS_SQL = with_tables("""
SELECT organization_id, data_id, "at", operation_start, operating_finish,
       CASE WHEN operation_start IS NULL THEN 'missing_start' WHEN operating_finish IS NULL THEN 'missing_finish'
            ELSE 'finish_not_after_start' END AS problem
FROM operating_period_table
WHERE operation_start IS NULL OR operating_finish IS NULL OR operating_finish <= operation_start""")

UPDATES_PER_OPERATING_PERIOD_SQL = with_tables(f"""
SELECT p.organization_id, p.data_id, p.operation_start, p.operating_finish,
       count(u.location_at) AS updates,
       count(DISTINCT CASE WHEN {_VID.replace('data_id', 'u.vehicle_id')} THEN u.vehicle_id END) AS vehicles
FROM periods p LEFT JOIN ups u ON u.organization_id = p.organization_id
  AND p.operation_start <= u.location_at AND u.location_at < p.operating_finish
GROUP BY ALL""", """
periods AS (
  SELECT DISTINCT organization_id, data_id, operation_start, operating_finish FROM operating_period_table
  WHERE operation_start IS NOT NULL AND operating_finish IS NOT NULL AND operating_finish > operation_start
),
ups AS (
  SELECT organization_id, data_id AS vehicle_id, location_at FROM vehicle_table
  WHERE event = 'update' AND location_at IS NOT NULL
)""")

UPDATES_OUTSIDE_PERIODS_SQL = with_tables("""
SELECT organization_id, CAST(location_at AS DATE) AS event_date,
       count(*) FILTER (WHERE inside) AS inside, count(*) FILTER (WHERE NOT inside) AS outside
FROM (SELECT u.*, EXISTS (SELECT 1 FROM intervals i WHERE i.organization_id = u.organization_id
                          AND i.operation_start <= u.location_at AND u.location_at < i.operating_finish) AS inside
      FROM vehicle_table u WHERE event = 'update' AND location_at IS NOT NULL)
GROUP BY ALL""", _CURRENT)

_ISLANDS = """
days AS (
  SELECT organization_id, operation_start, operating_finish,
         unnest(generate_series(CAST(operation_start AS DATE),
                                CAST(operating_finish - INTERVAL 1 MICROSECOND AS DATE), INTERVAL 1 DAY)) AS d
  FROM intervals
), clipped AS (
  SELECT organization_id, CAST(d AS DATE) AS d, greatest(operation_start, d) AS s,
         least(operating_finish, d + INTERVAL 1 DAY) AS f FROM days
), marked AS (
  SELECT *, CASE WHEN s > max(f) OVER (PARTITION BY organization_id, d ORDER BY s, f
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 OR max(f) OVER (PARTITION BY organization_id, d ORDER BY s, f
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL THEN 1 ELSE 0 END AS new_island
  FROM clipped
), islands AS (
  SELECT organization_id, d, sum(new_island) OVER (PARTITION BY organization_id, d ORDER BY s, f
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island, s, f
  FROM marked
)"""

ORG_PERIOD_COVERAGE_SQL = with_tables("""
SELECT organization_id, d, sum(hours) AS covered_hours, (SELECT count(*) FROM clipped c
       WHERE c.organization_id = g.organization_id AND c.d = g.d) AS periods
FROM (SELECT organization_id, d, island, epoch_us(max(f) - min(s)) / 3.6e9 AS hours FROM islands GROUP BY ALL) g
GROUP BY organization_id, d""", _CURRENT, _ISLANDS)


VEHICLE_UTILIZATION_DAILY_SQL = with_tables("""
SELECT organization_id, data_id, d, inside / 3.6e9 AS inside_hours, (observed - inside) / 3.6e9 AS idle_hours FROM (
  SELECT s.organization_id, s.data_id, s.d, epoch_us(s.l - s.f) AS observed,
         coalesce(sum(greatest(epoch_us(least(s.l, i.f) - greatest(s.f, i.s)), 0)) FILTER (i.s IS NOT NULL), 0) AS inside
  FROM (SELECT organization_id, data_id, CAST(location_at AS DATE) AS d, min(location_at) AS f, max(location_at) AS l
        FROM positions_all GROUP BY ALL) s
  LEFT JOIN (SELECT organization_id, d, island, min(s) AS s, max(f) AS f FROM islands GROUP BY ALL) i
    ON i.organization_id = s.organization_id AND i.d = s.d
  GROUP BY s.organization_id, s.data_id, s.d, s.f, s.l)""", _POSITIONS, _CURRENT, _ISLANDS)

PERIOD_UPDATE_GAPS_SQL = with_tables("""
SELECT i.organization_id, i.data_id AS period_id, i.operation_start, i.operating_finish, count(DISTINCT r.data_id) AS vehicles,
       max(epoch_us(least(r.until, i.operating_finish) - r.location_at)) / 3.6e9 AS longest_hours
FROM intervals i JOIN silences r ON r.organization_id = i.organization_id
 AND r.location_at >= i.operation_start AND r.location_at < i.operating_finish
WHERE least(r.until, i.operating_finish) - r.location_at > INTERVAL 4 HOUR
GROUP BY ALL""", _CURRENT, f"""
reports AS (
  SELECT DISTINCT organization_id, data_id, location_at FROM vehicle_table
  WHERE event = 'update' AND location_at IS NOT NULL AND {_VID}
), silences AS (
  SELECT r.*, coalesce(n.next, (SELECT max(location_at) FROM reports)) AS until FROM reports r
  JOIN (SELECT data_id, location_at, lead(location_at) OVER (PARTITION BY data_id ORDER BY location_at) AS next
        FROM (SELECT DISTINCT data_id, location_at FROM reports)) n USING (data_id, location_at)
)""")

LATE_ARRIVAL_WATERMARK_REPORT_SQL = with_tables("""
SELECT f.object_key, f.arrived_at, f.newest_before, count(b.object_key) AS events, count(*) FILTER (b.behind > 0) AS late,
       quantile_disc(b.behind, 0.95) AS p95, quantile_disc(b.behind, 0.99) AS p99, max(b.behind) AS max_behind
FROM ordered_files f LEFT JOIN behind b USING (object_key)
GROUP BY f.object_key, f.arrived_at, f.newest_before""", """
live_events AS (
  SELECT object_key, "at" FROM vehicle_table_keyed UNION ALL SELECT object_key, "at" FROM operating_period_table_keyed
), ordered_files AS (
  SELECT k.object_key, a.arrived_at, max(e.newest) OVER (ORDER BY a.arrived_at NULLS FIRST, k.object_key COLLATE C
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM (SELECT DISTINCT object_key FROM feed_lines) k LEFT JOIN live_files a USING (object_key)
  LEFT JOIN (SELECT object_key, max("at") AS newest FROM live_events GROUP BY ALL) e USING (object_key)
), behind AS (
  SELECT object_key, CASE WHEN newest_before IS NOT NULL THEN greatest(epoch_us(newest_before - "at") / 1e6, 0) END AS behind
  FROM live_events JOIN ordered_files USING (object_key)
)""").replace("feed_lines", "live_lines")

VEHICLE_ORG_HISTORY_SQL = with_tables("""
SELECT data_id, organization_id, valid_from, lead(valid_from) OVER (PARTITION BY data_id ORDER BY valid_from, organization_id) AS valid_to, rows
FROM (SELECT data_id, organization_id, min("at") AS valid_from, count(*) AS rows
      FROM (SELECT *, sum(CASE WHEN organization_id = before THEN 0 ELSE 1 END)
                      OVER (PARTITION BY data_id ORDER BY "at", organization_id ROWS UNBOUNDED PRECEDING) AS run FROM changes)
      GROUP BY data_id, organization_id, run)""", f"""
changes AS (
  SELECT data_id, "at", organization_id, lag(organization_id) OVER (PARTITION BY data_id ORDER BY "at", organization_id) AS before
  FROM vehicle_table WHERE {_VID}
)""")

HOURLY_FIGURE_REVISIONS_SQL = with_tables("""
SELECT organization_id, hour, count(DISTINCT data_id) FILTER (arrived_at <= hour + INTERVAL 70 MINUTE) AS published,
       count(DISTINCT data_id) AS final, nullif(max(first_arrival), TIMESTAMP '1970-01-01') AS final_at
FROM (SELECT *, min(arrived_at) OVER (PARTITION BY organization_id, hour, data_id) AS first_arrival FROM arrivals)
GROUP BY ALL""", f"""
arrivals AS (
  SELECT organization_id, date_trunc('hour', "at") AS hour, data_id, coalesce(arrived_at, TIMESTAMP '1970-01-01') AS arrived_at
  FROM vehicle_table_keyed LEFT JOIN live_files USING (object_key) WHERE event = 'update' AND {_VID}
)""").replace("feed_lines", "live_lines")
