"""Reference SQL (DuckDB dialect) for the forecast-row jobs.

An independent statement of what the jobs compute, used by the tests: it
walks each document with DuckDB's JSON functions and checks every read
field's JSON type itself, where the jobs rely on Spark's typed parser.
Views are the project tables under their own names.
"""

# Current files: newest write per snapshot name, ties to the smallest path.
CURRENT_FILES = """
current_files AS (
  SELECT * FROM forecast_snapshots WHERE snapshot_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY snapshot_name
                             ORDER BY modification_time DESC, path) = 1
)"""

# Parsed documents with a corrupt flag: not one JSON object, or a read field
# of the wrong JSON type (integers must be written without '.' or exponent).
PARSED_DOCUMENTS = """
docs AS (
  SELECT path, snapshot_name, modification_time, length,
         CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT'
              THEN content::JSON END AS doc
  FROM {source}
),
entries_raw AS (
  SELECT d.path AS path, e.value AS e
  FROM docs d, json_each(d.doc, '$.list') e
  WHERE json_type(d.doc, '$.list') = 'ARRAY'
),
entry_bad AS (
  SELECT DISTINCT r.path FROM entries_raw r
  WHERE NOT (
    coalesce(json_type(r.e), 'NULL') IN ('NULL', 'OBJECT')
    AND coalesce(json_type(r.e, '$.dt'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND coalesce(json_type(r.e, '$.main'), 'NULL') IN ('NULL', 'OBJECT')
    AND coalesce(json_type(r.e, '$.main.temp'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
    AND coalesce(json_type(r.e, '$.main.pressure'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND coalesce(json_type(r.e, '$.wind'), 'NULL') IN ('NULL', 'OBJECT')
    AND coalesce(json_type(r.e, '$.wind.speed'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
    AND coalesce(json_type(r.e, '$.weather'), 'NULL') IN ('NULL', 'ARRAY')
    AND NOT EXISTS (
      SELECT 1 FROM json_each(r.e, '$.weather') w
      WHERE json_type(r.e, '$.weather') = 'ARRAY' AND NOT (
        coalesce(json_type(w.value), 'NULL') IN ('NULL', 'OBJECT')
        AND coalesce(json_type(w.value, '$.description'), 'NULL') IN ('NULL', 'VARCHAR')))
  )
),
parsed AS (
  SELECT d.*,
    (doc IS NULL
     OR coalesce(json_type(doc, '$.city'), 'NULL') NOT IN ('NULL', 'OBJECT')
     OR coalesce(json_type(doc, '$.city.name'), 'NULL') NOT IN ('NULL', 'VARCHAR')
     OR coalesce(json_type(doc, '$.list'), 'NULL') NOT IN ('NULL', 'ARRAY')
     OR d.path IN (SELECT path FROM entry_bad)) AS is_corrupt
  FROM docs d
)"""

# One row per list element of the good current documents, with forecast
# columns and lineage.
# Forecast rows of the good documents in ``parsed``.
ROWS_FROM_PARSED = """
entries AS (
  SELECT p.snapshot_name, p.path,
         json_extract_string(p.doc, '$.city.name') AS city_name,
         CAST(e.key AS INTEGER) AS pos,
         CASE WHEN json_type(e.value) = 'OBJECT' THEN e.value END AS e
  FROM parsed p, json_each(p.doc, '$.list') e
  WHERE NOT p.is_corrupt AND json_type(p.doc, '$.list') = 'ARRAY'
),
rows AS (
  SELECT city_name,
    strftime(make_timestamp(CAST(json_extract(e, '$.dt') AS BIGINT) * 1000000),
             '%Y-%m-%d %H:%M:%S') AS forecast_time,
    round(CAST(json_extract(e, '$.main.temp') AS DOUBLE) - CAST(273.15 AS DOUBLE), 2)
      AS temperature_celsius,
    CAST(json_extract(e, '$.main.pressure') AS BIGINT) AS pressure,
    CAST(json_extract(e, '$.wind.speed') AS DOUBLE) AS wind_speed,
    json_extract_string(e, '$.weather[0].description') AS description,
    snapshot_name,
    timezone('UTC', try_strptime(regexp_extract(snapshot_name,
      '(?s)^raw_weather_(.*)_(\\d{4}-\\d{2}-\\d{2}_\\d{6})\\.json$', 2), '%Y-%m-%d_%H%M%S'))
      AS fetched_at,
    pos,
    e AS entry,
    path
  FROM entries
)"""


def flattened_rows_from(source: str) -> str:
    """CTEs ending in ``rows``: the forecast rows of ``source``, a relation
    with ``path, snapshot_name, modification_time, length, content``."""
    return PARSED_DOCUMENTS.format(source=source) + "," + ROWS_FROM_PARSED


FLATTENED_ROWS = CURRENT_FILES + "," + flattened_rows_from("current_files")

_ROWS = "city_name, forecast_time, temperature_celsius, pressure, wind_speed, description, snapshot_name, fetched_at, pos"

FLATTEN_FORECASTS = f"WITH {FLATTENED_ROWS} SELECT {_ROWS} FROM rows"

PROJECT_FORECASTS = f"""WITH {FLATTENED_ROWS}
SELECT city_name, forecast_time, temperature_celsius, pressure, wind_speed, description FROM rows"""

EXPLODE_ENTRIES = f"""WITH {FLATTENED_ROWS}
SELECT snapshot_name, pos, city_name, entry IS NULL AS is_null_entry,
       CAST(json_extract(entry, '$.dt') AS BIGINT) AS dt
FROM rows"""

ROWS_WITH_NULL_TEMPERATURE = f"WITH {FLATTENED_ROWS} SELECT {_ROWS} FROM rows WHERE temperature_celsius IS NULL"

EPOCH_TO_TEXT = f"""WITH {FLATTENED_ROWS}
SELECT snapshot_name, pos, CAST(json_extract(entry, '$.dt') AS BIGINT) AS dt, forecast_time
FROM rows WHERE json_extract(entry, '$.dt') IS NOT NULL AND json_type(entry, '$.dt') <> 'NULL'"""

KELVIN_TO_CELSIUS = f"""WITH {FLATTENED_ROWS}
SELECT snapshot_name, pos, CAST(json_extract(entry, '$.main.temp') AS DOUBLE) AS temp_kelvin,
       temperature_celsius
FROM rows WHERE entry IS NOT NULL AND coalesce(json_type(entry, '$.main.temp'), 'NULL') <> 'NULL'"""

FIRST_DESCRIPTION = f"""WITH {FLATTENED_ROWS}
SELECT snapshot_name, pos,
  CASE WHEN json_type(entry, '$.weather') = 'ARRAY'
       THEN CAST(json_array_length(entry, '$.weather') AS INTEGER) END AS conditions,
  description
FROM rows WHERE entry IS NOT NULL"""

ROW_COUNT = f"WITH {FLATTENED_ROWS} SELECT count(*) AS rows FROM rows"

NULL_PROFILE = f"""WITH {FLATTENED_ROWS}
SELECT * FROM (SELECT
  count(*) - count(city_name) AS city_name,
  count(*) - count(forecast_time) AS forecast_time,
  count(*) - count(temperature_celsius) AS temperature_celsius,
  count(*) - count(pressure) AS pressure,
  count(*) - count(wind_speed) AS wind_speed,
  count(*) - count(description) AS description FROM rows)
UNPIVOT (null_count FOR column_name IN
  (city_name, forecast_time, temperature_celsius, pressure, wind_speed, description))"""

DEDUPED_ROWS = FLATTENED_ROWS + """,
deduped AS (
  SELECT * FROM rows
  QUALIFY row_number() OVER (PARTITION BY snapshot_name, city_name, forecast_time ORDER BY pos) = 1
)"""

DEDUPE_FORECASTS = f"WITH {DEDUPED_ROWS} SELECT {_ROWS} FROM deduped"

DEDUPE_BY_FORECAST_TIME = f"""WITH {FLATTENED_ROWS}
SELECT {_ROWS} FROM rows
QUALIFY row_number() OVER (PARTITION BY forecast_time ORDER BY snapshot_name, pos) = 1"""

PREVIEW = f"WITH {FLATTENED_ROWS} SELECT {_ROWS} FROM rows ORDER BY snapshot_name, pos LIMIT 20"

NEWEST_ROWS = FLATTENED_ROWS + """,
newest AS (
  SELECT * FROM rows WHERE city_name IS NOT NULL AND forecast_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city_name, forecast_time
                             ORDER BY fetched_at DESC NULLS LAST, snapshot_name, pos) = 1
)"""

NEWEST_FORECASTS = f"WITH {NEWEST_ROWS} SELECT {_ROWS} FROM newest"

ALL_CONDITIONS = f"""WITH {FLATTENED_ROWS}
SELECT r.snapshot_name, r.pos, CAST(w.key AS INTEGER) AS cond_pos,
  TRY_CAST(json_extract_string(w.value, '$.id') AS BIGINT) AS condition_id,
  json_extract_string(w.value, '$.main') AS condition_main,
  json_extract_string(w.value, '$.description') AS description
FROM rows r, json_each(r.entry, '$.weather') w
WHERE r.entry IS NOT NULL AND json_type(r.entry, '$.weather') = 'ARRAY'"""
