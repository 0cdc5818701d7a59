"""Reference SQL (DuckDB dialect) for jobs that compare plans with responses
and forecasts with measurements."""

from stratus.plans.fetch_sql import USABLE
from stratus.plans.forecast_sql import CURRENT_FILES, DEDUPED_ROWS, NEWEST_FORECASTS

SLOTS = """slots AS (
  SELECT city, planned_at, min(started_at) AS started_at,
    least(coalesce(lead(planned_at) OVER (PARTITION BY city ORDER BY planned_at), planned_at + INTERVAL 1 DAY),
          planned_at + INTERVAL 1 DAY) AS ends_at
  FROM fetch_schedule GROUP BY city, planned_at)"""

PLANNED_FETCH_OUTCOMES = f"""WITH {SLOTS},
r AS (SELECT city, fetched_at, {USABLE} AS usable FROM fetch_responses),
g AS (
  SELECT s.city, s.planned_at, any_value(s.started_at) AS started_at, count(r.city) AS fetches,
    min(r.fetched_at) FILTER (WHERE r.usable) AS answered_at
  FROM slots s LEFT JOIN r ON r.city = s.city AND r.fetched_at >= s.planned_at AND r.fetched_at < s.ends_at
  GROUP BY s.city, s.planned_at)
SELECT city, planned_at,
  CASE WHEN answered_at IS NOT NULL THEN 'ok' WHEN fetches > 0 THEN 'failed'
       WHEN started_at IS NOT NULL THEN 'unanswered' ELSE 'skipped' END AS outcome,
  started_at, answered_at,
  (epoch_us(started_at) - epoch_us(planned_at)) / 1e6 AS start_delay_seconds,
  (epoch_us(answered_at) - epoch_us(started_at)) / 1e6 AS response_seconds
FROM g"""

FETCH_LATENCY_BY_CITY = f"""WITH {SLOTS},
d AS (
  SELECT s.city, s.planned_at, (epoch_us(min(r.fetched_at)) - epoch_us(s.planned_at)) / 1e6 AS delay
  FROM slots s LEFT JOIN fetch_responses r ON r.city = s.city AND r.status IS NOT NULL
    AND r.fetched_at >= s.planned_at AND r.fetched_at < s.ends_at
  GROUP BY s.city, s.planned_at)
SELECT city, count(*) AS slots, count(delay) AS answered, avg(delay) AS mean_delay_seconds,
  list_sort(list(delay) FILTER (WHERE delay IS NOT NULL))[(19 * count(delay) + 19) // 20] AS p95_delay_seconds,
  max(delay) AS max_delay_seconds
FROM d GROUP BY city"""

MATCHED_FORECASTS = f"""{DEDUPED_ROWS},
measured AS (
  SELECT city_name, observed_at, avg(temperature_celsius) FILTER (WHERE NOT isnan(temperature_celsius)) AS t,
    avg(pressure) FILTER (WHERE NOT isnan(pressure)) AS p, avg(wind_speed) FILTER (WHERE NOT isnan(wind_speed)) AS w
  FROM observed_weather GROUP BY city_name, observed_at),
matched AS (
  SELECT d.*, observed_at, t, p, w
  FROM deduped d JOIN measured m ON m.city_name = d.city_name
    AND m.observed_at = timezone('UTC', CAST(d.forecast_time AS TIMESTAMP))
  WHERE fetched_at IS NOT NULL)"""

FORECAST_ERROR_BY_LEAD_TIME = f"""WITH {MATCHED_FORECASTS}
SELECT CAST(floor((epoch_us(observed_at) - epoch_us(fetched_at)) / 10800e6) * 3 AS INTEGER) AS lead_bucket,
  count(*) AS forecasts, avg(temperature_celsius - t) AS temperature_bias,
  avg(abs(temperature_celsius - t)) AS temperature_mae, sqrt(avg((temperature_celsius - t) ** 2)) AS temperature_rmse,
  avg(abs(pressure - p)) AS pressure_mae, avg(abs(wind_speed - w)) AS wind_mae
FROM matched GROUP BY lead_bucket"""

CALIBRATE_FORECASTS = f"""WITH {MATCHED_FORECASTS},
pairs AS (
  SELECT city_name, temperature_celsius AS f, t AS m, forecast_time < '2026-04-15 00:00:00' AS early
  FROM matched WHERE f IS NOT NULL AND m IS NOT NULL),
lines AS (
  SELECT city_name, count(*) AS train_pairs,
    CASE WHEN min(f) = max(f) THEN 1.0 ELSE covar_pop(m, f) / var_pop(f) END AS slope,
    avg(m) - slope * avg(f) AS intercept
  FROM pairs WHERE early GROUP BY city_name)
SELECT l.city_name, train_pairs, any_value(intercept) AS intercept, any_value(slope) AS slope,
  count(f) AS test_pairs, avg(abs(f - m)) AS raw_mae, avg(abs(intercept + slope * f - m)) AS corrected_mae
FROM lines l LEFT JOIN pairs p ON p.city_name = l.city_name AND NOT early
GROUP BY l.city_name, train_pairs"""

HOURLY_FORECASTS = f"""WITH n AS (
  SELECT city_name, epoch(CAST(forecast_time AS TIMESTAMP))::BIGINT AS s, temperature_celsius AS t
  FROM ({NEWEST_FORECASTS}) WHERE temperature_celsius IS NOT NULL),
spans AS (SELECT *, lead(s) OVER w AS s2, lead(t) OVER w AS t2 FROM n WINDOW w AS (PARTITION BY city_name ORDER BY s)),
steps AS (SELECT *, unnest([0, 1, 2, 3]) AS k FROM spans),
hours AS (SELECT *, (s // 3600 + k) * 3600 AS h FROM steps)
SELECT city_name, to_timestamp(h) AS forecast_hour,
  CASE WHEN h = s THEN t ELSE t + (t2 - t) * (h - s) / (s2 - s) END AS temperature_celsius, h <> s AS interpolated
FROM hours WHERE h = s OR (h > s AND h < s2 AND s2 - s <= 10800)"""

HISTORY_WITH_CITY_IDS = """WITH c AS (
  SELECT lower(nfc_normalize(trim(city))) AS key, min(city_id) AS city_id
  FROM forecast_cities GROUP BY key)
SELECT h.*, c.city_id, r.country
FROM forecast_history h LEFT JOIN c ON c.key = lower(nfc_normalize(trim(h.city_name)))
LEFT JOIN forecast_cities r ON r.city_id = c.city_id"""

STORE_SCHEMA_INVENTORY = f"""WITH RECURSIVE {CURRENT_FILES},
nodes AS (
  SELECT path, '' AS field_path, content::JSON AS v FROM current_files
  WHERE CASE WHEN json_valid(content) THEN json_type(content) = 'OBJECT' ELSE false END
  UNION ALL
  SELECT n.path, CASE WHEN json_type(n.v) = 'ARRAY' THEN n.field_path || '[]'
                      WHEN n.field_path = '' THEN e.key ELSE n.field_path || '.' || e.key END, e.value
  FROM nodes n, json_each(n.v) e WHERE json_type(n.v) IN ('ARRAY', 'OBJECT'))
SELECT field_path, CASE json_type(v) WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer'
    WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'decimal' ELSE lower(json_type(v)) END AS json_type,
  count(DISTINCT path) AS documents, count(*) AS occurrences
FROM nodes WHERE field_path <> '' GROUP BY ALL"""
