"""Reference SQL (DuckDB dialect) for the analytics and forecast-table
reports."""

from stratus.plans.forecast_sql import DEDUPED_ROWS, FLATTENED_ROWS, NEWEST_ROWS

_VALID = "city_name IS NOT NULL AND forecast_time IS NOT NULL AND temperature_celsius IS NOT NULL"

FORECAST_REVISIONS = f"""WITH {DEDUPED_ROWS}
SELECT city_name, forecast_time,
  CAST(row_number() OVER w AS INTEGER) AS revision, fetched_at, snapshot_name, temperature_celsius,
  temperature_celsius - lag(temperature_celsius) OVER w AS change
FROM deduped WHERE {_VALID}
WINDOW w AS (PARTITION BY city_name, forecast_time ORDER BY fetched_at, snapshot_name, pos)"""

FORECAST_SPREAD_BY_TIME = f"""WITH {DEDUPED_ROWS}
SELECT city_name, forecast_time, count(*) AS forecasts, min(temperature_celsius) AS min_temp,
  max(temperature_celsius) AS max_temp, max(temperature_celsius) - min(temperature_celsius) AS spread
FROM deduped WHERE {_VALID} GROUP BY city_name, forecast_time"""

FORECAST_DRIFT_BY_LEAD_TIME = f"""WITH {DEDUPED_ROWS},
newest AS (
  SELECT * FROM rows WHERE city_name IS NOT NULL AND forecast_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city_name, forecast_time
                             ORDER BY fetched_at DESC NULLS LAST, snapshot_name, pos) = 1)
SELECT CAST(floor((epoch(strptime(d.forecast_time, '%Y-%m-%d %H:%M:%S')) - epoch(d.fetched_at))
                  / 10800) * 3 AS INTEGER) AS lead_bucket,
  count(*) AS rows, avg(abs(d.temperature_celsius - n.temperature_celsius)) AS mean_abs_diff
FROM deduped d JOIN newest n USING (city_name, forecast_time)
WHERE d.temperature_celsius IS NOT NULL AND n.temperature_celsius IS NOT NULL
GROUP BY 1"""

DAILY_CITY_SUMMARY = f"""WITH {NEWEST_ROWS},
days AS (SELECT *, substr(forecast_time, 1, 10) AS forecast_date FROM newest),
modes AS (
  SELECT city_name, forecast_date, description FROM (
    SELECT city_name, forecast_date, description, count(*) AS n FROM days
    WHERE description IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY city_name, forecast_date ORDER BY n DESC, description) = 1)
SELECT d.city_name, d.forecast_date, count(*) AS slots, min(temperature_celsius) AS min_temp,
  max(temperature_celsius) AS max_temp, avg(temperature_celsius) AS avg_temp,
  max(wind_speed) AS max_wind, any_value(m.description) AS dominant_description
FROM days d LEFT JOIN modes m USING (city_name, forecast_date)
GROUP BY d.city_name, d.forecast_date"""

DESCRIPTION_FREQUENCIES = rf"""WITH {FLATTENED_ROWS}
SELECT lower(regexp_replace(description, '^\s+|\s+$', '', 'g')) AS description_key,
  count(*) AS entries, count(DISTINCT city_name) AS cities
FROM rows GROUP BY 1"""

CONDITION_CHANGES = f"""WITH {NEWEST_ROWS}
SELECT city_name, forecast_time, previous_description, description FROM (
  SELECT city_name, forecast_time, description,
    lag(description) OVER (PARTITION BY city_name ORDER BY forecast_time) AS previous_description
  FROM newest WHERE description IS NOT NULL)
WHERE previous_description IS NOT NULL AND previous_description <> description"""

ROLLING_TEMPERATURE_24H = f"""WITH {NEWEST_ROWS},
t AS (SELECT *, CAST(epoch(strptime(forecast_time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS s
      FROM newest WHERE temperature_celsius IS NOT NULL)
SELECT city_name, forecast_time, count(*) OVER w AS samples, avg(temperature_celsius) OVER w AS avg_24h
FROM t WINDOW w AS (PARTITION BY city_name ORDER BY s RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW)"""

TEMPERATURE_EXTREMES_TOP10 = f"""WITH {NEWEST_ROWS},
t AS (SELECT * FROM newest WHERE temperature_celsius IS NOT NULL)
SELECT * FROM (
  SELECT 'hottest' AS kind, CAST(row_number() OVER (ORDER BY temperature_celsius DESC, city_name,
         forecast_time) AS INTEGER) AS rank, city_name, forecast_time, temperature_celsius FROM t)
WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'coldest' AS kind, CAST(row_number() OVER (ORDER BY temperature_celsius, city_name,
         forecast_time) AS INTEGER) AS rank, city_name, forecast_time, temperature_celsius FROM t)
WHERE rank <= 10"""

_ROWS = "city_name, forecast_time, temperature_celsius, pressure, wind_speed, description, snapshot_name, fetched_at, pos"

NEWEST_FORECAST_IN_HISTORY = f"""SELECT {_ROWS} FROM forecast_history
WHERE city_name IS NOT NULL AND forecast_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_name, forecast_time ORDER BY
  fetched_at DESC NULLS LAST, snapshot_name NULLS LAST, pos NULLS LAST,
  temperature_celsius NULLS LAST, pressure NULLS LAST, wind_speed NULLS LAST,
  description NULLS LAST) = 1"""

COMPACT_HISTORY = f"SELECT DISTINCT {_ROWS} FROM forecast_history"

RELOADED_SNAPSHOTS = """SELECT snapshot_name, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_positions
FROM (SELECT snapshot_name, pos, count(*) AS n FROM forecast_history
      WHERE snapshot_name IS NOT NULL AND pos IS NOT NULL GROUP BY ALL)
GROUP BY snapshot_name HAVING max(n) > 1"""

_SUMMARY = """count(*) AS total_rows, min(forecast_time) AS earliest_forecast,
  max(forecast_time) AS latest_forecast, count(DISTINCT city_name) AS unique_cities"""

TABLE_SUMMARY = f"SELECT {_SUMMARY} FROM forecast_history"

SUMMARY_PER_FETCH_DATE = f"""SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, {_SUMMARY}
FROM forecast_history GROUP BY 1"""

HISTORY_COVERAGE_BY_CITY = """SELECT city_name, count(*) AS rows,
  count(DISTINCT forecast_time) AS distinct_times, min(forecast_time) AS first_time,
  max(forecast_time) AS last_time, count(*) - count(snapshot_name) AS rows_without_lineage
FROM forecast_history GROUP BY city_name"""

FORECAST_TABLE_DRIFT = f"""WITH {NEWEST_ROWS},
t AS ({NEWEST_FORECAST_IN_HISTORY}),
j AS (
  SELECT coalesce(t.city_name, n.city_name) AS city_name,
         coalesce(t.forecast_time, n.forecast_time) AS forecast_time,
         t.city_name IS NOT NULL AS in_table, n.city_name IS NOT NULL AS in_store,
         t.temperature_celsius AS table_temperature_celsius,
         n.temperature_celsius AS stored_temperature_celsius,
         t.fetched_at AS table_fetched_at, n.fetched_at AS stored_fetched_at,
         (t.temperature_celsius IS NOT DISTINCT FROM n.temperature_celsius
          AND t.pressure IS NOT DISTINCT FROM n.pressure
          AND t.wind_speed IS NOT DISTINCT FROM n.wind_speed
          AND t.description IS NOT DISTINCT FROM n.description
          AND t.snapshot_name IS NOT DISTINCT FROM n.snapshot_name
          AND t.fetched_at IS NOT DISTINCT FROM n.fetched_at
          AND t.pos IS NOT DISTINCT FROM n.pos) AS same
  FROM t FULL OUTER JOIN newest n ON t.city_name = n.city_name AND t.forecast_time = n.forecast_time)
SELECT city_name, forecast_time,
  CASE WHEN NOT in_table THEN 'missing_in_table' WHEN NOT in_store THEN 'missing_in_store'
       ELSE 'differs' END AS status,
  table_temperature_celsius, stored_temperature_celsius, table_fetched_at, stored_fetched_at
FROM j WHERE NOT in_table OR NOT in_store OR NOT same"""

WEATHER_WARNINGS = f"""WITH {NEWEST_ROWS},
signs AS (
  SELECT city_name, CAST(forecast_time AS TIMESTAMP) AS slot, 'frost' AS kind, temperature_celsius AS value
  FROM newest WHERE temperature_celsius < 0
  UNION ALL
  SELECT city_name, CAST(forecast_time AS TIMESTAMP), 'strong_wind', wind_speed FROM newest WHERE wind_speed >= 10.8),
marked AS (
  SELECT *, coalesce(slot - lag(slot) OVER timeline > INTERVAL 3 HOUR, true) AS starts
  FROM signs WINDOW timeline AS (PARTITION BY city_name, kind ORDER BY slot)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY city_name, kind ORDER BY slot) AS period FROM marked)
SELECT city_name, kind, timezone('UTC', min(slot)) AS period_start, timezone('UTC', max(slot)) AS period_end,
  count(*) AS slots, CASE kind WHEN 'frost' THEN min(value) ELSE max(value) END AS peak
FROM numbered GROUP BY city_name, kind, period"""
