"""Reference SQL (DuckDB dialect) for the landing jobs in ``landing``."""

_ELIGIBLE = """
SELECT object_key AS source_key, substr(object_key, 6) AS raw_key, size_bytes, etag
FROM source_objects
WHERE starts_with(object_key, 'data/') AND ends_with(object_key, '.json') AND size_bytes > 0"""

SELECT_DAILY_FILES_SQL = f"""
SELECT * FROM ({_ELIGIBLE}) WHERE starts_with(source_key, 'data/2019-06-03')"""

DAILY_LANDING_SQL = f"""
SELECT s.source_key, s.raw_key,
       CASE WHEN l.object_key IS NULL THEN 'copy'
            WHEN l.size_bytes = s.size_bytes AND l.etag = s.etag THEN 'skip' ELSE 'replace' END AS action
FROM ({SELECT_DAILY_FILES_SQL}) s LEFT JOIN landed_objects l ON l.object_key = s.raw_key"""

RAW_ZONE_AUDIT_SQL = f"""
SELECT coalesce(s.raw_key, l.object_key) AS raw_key,
       CASE WHEN l.object_key IS NULL THEN 'missing' WHEN s.raw_key IS NULL THEN 'stray'
            WHEN s.size_bytes = l.size_bytes AND s.etag = l.etag THEN 'ok' ELSE 'altered' END AS status,
       s.size_bytes AS source_size, l.size_bytes AS landed_size
FROM ({_ELIGIBLE}) s FULL OUTER JOIN landed_objects l ON l.object_key = s.raw_key"""
