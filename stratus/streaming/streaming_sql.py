"""Reference SQL (DuckDB dialect) for the final results of the streaming
jobs, stated over the whole tables."""

from stratus.plans.fetch_sql import USABLE
from stratus.plans.forecast_sql import NEWEST_FORECASTS, flattened_rows_from

STREAMING_NEWEST_FORECAST = NEWEST_FORECASTS

INGEST_INCREMENTAL = """WITH named AS (SELECT * FROM forecast_snapshots WHERE snapshot_name IS NOT NULL),
""" + flattened_rows_from("named") + """
SELECT city_name, forecast_time, temperature_celsius, pressure, wind_speed, description,
       snapshot_name, fetched_at, pos, path
FROM rows
QUALIFY row_number() OVER (PARTITION BY path, snapshot_name, city_name, forecast_time ORDER BY pos) = 1"""

STREAMING_FETCH_HEALTH = f"""SELECT timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS window_start,
  timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at)) + INTERVAL 1 HOUR) AS window_end,
  count(*) AS requests, count(*) FILTER (WHERE NOT {USABLE}) AS failures
FROM fetch_responses GROUP BY 1, 2"""

STREAMING_SNAPSHOT_COUNTS_BY_DAY = r"""SELECT fetch_date, count(*) AS files, CAST(sum(length) AS BIGINT) AS total_bytes
FROM (SELECT length, CAST(try_strptime(regexp_extract(snapshot_name,
        '(?s)^raw_weather_(.*)_(\d{4}-\d{2}-\d{2}_\d{6})\.json$', 2), '%Y-%m-%d_%H%M%S') AS DATE) AS fetch_date
      FROM forecast_snapshots)
WHERE fetch_date IS NOT NULL GROUP BY fetch_date"""
