"""Reference SQL (DuckDB dialect) for the store reports."""

from stratus.plans.forecast_sql import FLATTENED_ROWS, PARSED_DOCUMENTS

# City and UTC fetch time parsed from raw_weather_<city>_<yyyy-MM-dd_HHmmss>.json.
NAMED_FILES = r"""
stamped AS (
  SELECT *, timezone('UTC', try_strptime(regexp_extract(snapshot_name,
      '(?s)^raw_weather_(.*)_(\d{4}-\d{2}-\d{2}_\d{6})\.json$', 2), '%Y-%m-%d_%H%M%S')) AS fetched_at
  FROM forecast_snapshots
),
named AS (
  SELECT *, CASE WHEN fetched_at IS NOT NULL THEN regexp_extract(snapshot_name,
      '(?s)^raw_weather_(.*)_(\d{4}-\d{2}-\d{2}_\d{6})\.json$', 1) END AS city,
    CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date
  FROM stamped
)"""

LIST_SNAPSHOTS = "SELECT path, modification_time, length FROM forecast_snapshots"

LATEST_SNAPSHOT = """SELECT path, snapshot_name, modification_time FROM forecast_snapshots
ORDER BY modification_time DESC, path LIMIT 1"""

LATEST_SNAPSHOT_PER_CITY = f"""WITH {NAMED_FILES}
SELECT city, snapshot_name, path, fetched_at FROM named WHERE fetched_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city
                           ORDER BY fetched_at DESC, modification_time DESC, path) = 1"""

DEDUPE_SNAPSHOT_NAMES = """SELECT snapshot_name, path, modification_time, copies FROM (
  SELECT *, count(*) OVER (PARTITION BY snapshot_name) AS copies,
    row_number() OVER (PARTITION BY snapshot_name ORDER BY modification_time DESC, path) AS r
  FROM forecast_snapshots WHERE snapshot_name IS NOT NULL) WHERE r = 1"""

PARSE_SNAPSHOT_NAMES = f"WITH {NAMED_FILES} SELECT path, snapshot_name, city, fetched_at FROM named"

LATE_SNAPSHOT_ARRIVALS = f"""WITH {NAMED_FILES}
SELECT path, snapshot_name, fetched_at, modification_time,
  CAST(floor(epoch(modification_time) - epoch(fetched_at)) AS BIGINT) AS delay_seconds
FROM named WHERE fetched_at IS NOT NULL AND modification_time > fetched_at + INTERVAL 1 HOUR"""

STORE_INVENTORY_BY_DAY = f"""WITH {NAMED_FILES}
SELECT fetch_date, count(*) AS files, CAST(sum(length) AS BIGINT) AS total_bytes,
  count(DISTINCT city) AS cities
FROM named GROUP BY fetch_date"""

SNAPSHOT_FRESHNESS_PER_CITY = f"""WITH {NAMED_FILES},
per_city AS (SELECT city, max(fetched_at) AS last_fetched_at FROM named
             WHERE fetched_at IS NOT NULL GROUP BY city)
SELECT c.city_id, c.city, p.last_fetched_at,
  (epoch((SELECT max(fetched_at) FROM named)) - epoch(p.last_fetched_at)) / 3600.0 AS age_hours
FROM forecast_cities c LEFT JOIN per_city p ON p.city = lower(c.city)
WHERE c.active"""

READ_SNAPSHOTS = "WITH " + PARSED_DOCUMENTS.format(source="forecast_snapshots") + """
SELECT path, snapshot_name, is_corrupt,
  CASE WHEN NOT is_corrupt THEN json_extract_string(doc, '$.city.name') END AS city_name,
  CASE WHEN NOT is_corrupt THEN TRY_CAST(json_extract_string(doc, '$.city.id') AS BIGINT) END AS city_id,
  CASE WHEN NOT is_corrupt AND json_type(doc, '$.list') = 'ARRAY'
       THEN CAST(json_array_length(doc, '$.list') AS INTEGER) END AS entry_count
FROM parsed"""

SCHEMA_CONFORMANCE_REPORT = "WITH " + PARSED_DOCUMENTS.format(source="forecast_snapshots") + """
SELECT path, snapshot_name,
  CASE WHEN doc IS NULL THEN 'invalid_json'
       WHEN is_corrupt THEN 'type_mismatch'
       WHEN coalesce(json_type(doc, '$.list'), 'NULL') <> 'ARRAY'
            OR json_array_length(doc, '$.list') = 0 THEN 'no_entries'
       ELSE 'ok' END AS status
FROM parsed"""

QUARANTINE_CORRUPT_SNAPSHOTS = "WITH " + PARSED_DOCUMENTS.format(source="forecast_snapshots") + """
SELECT path, snapshot_name, modification_time, length,
  CASE WHEN doc IS NULL THEN 'invalid_json' ELSE 'type_mismatch' END AS reason
FROM parsed WHERE is_corrupt"""

SNAPSHOT_ENTRY_PROFILE = f"""WITH {FLATTENED_ROWS},
timed AS (SELECT snapshot_name, entry, CAST(json_extract(entry, '$.dt') AS BIGINT) AS dt FROM rows)
SELECT snapshot_name,
  CAST(count(*) AS INTEGER) AS entries,
  CAST(count(*) FILTER (WHERE entry IS NULL) AS INTEGER) AS null_entries,
  CAST(count(*) FILTER (WHERE entry IS NOT NULL AND dt IS NULL) AS INTEGER) AS without_time,
  CAST(count(DISTINCT dt) AS INTEGER) AS distinct_times,
  CAST(count(dt) - count(DISTINCT dt) AS INTEGER) AS repeated_times,
  strftime(make_timestamp(min(dt) * 1000000), '%Y-%m-%d %H:%M:%S') AS first_time,
  strftime(make_timestamp(max(dt) * 1000000), '%Y-%m-%d %H:%M:%S') AS last_time,
  CAST((max(dt) - min(dt)) // 10800 + 1 - count(DISTINCT dt) AS INTEGER) AS missing_slots
FROM timed GROUP BY snapshot_name"""

UNLOADED_SNAPSHOTS = """WITH current_files AS (
  SELECT * FROM forecast_snapshots WHERE snapshot_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY snapshot_name ORDER BY modification_time DESC, path) = 1)
SELECT snapshot_name, path, modification_time, length FROM current_files c
WHERE NOT EXISTS (SELECT 1 FROM forecast_history h WHERE h.snapshot_name = c.snapshot_name)"""

RESTORED_SNAPSHOT_CHANGES = """SELECT snapshot_name, count(*) AS copies,
  count(DISTINCT md5(content)) AS distinct_contents,
  min(modification_time) AS first_written, max(modification_time) AS last_written
FROM forecast_snapshots WHERE snapshot_name IS NOT NULL
GROUP BY snapshot_name HAVING count(*) > 1"""

MISSING_DAILY_SNAPSHOTS = f"""WITH {NAMED_FILES},
days AS (SELECT DISTINCT city AS name_city, fetch_date AS day FROM named WHERE fetch_date IS NOT NULL),
spans AS (SELECT name_city, min(day) AS first, max(day) AS last FROM days GROUP BY name_city),
wanted AS (
  SELECT c.city_id, c.city, s.name_city, CAST(unnest(generate_series(s.first, s.last, INTERVAL 1 DAY)) AS DATE) AS day
  FROM forecast_cities c JOIN spans s ON s.name_city = lower(c.city) WHERE c.active)
SELECT city_id, city, day AS missing_date FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM days d WHERE d.name_city = w.name_city AND d.day = w.day)"""
