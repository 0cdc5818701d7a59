"""Reference SQL (DuckDB dialect) for the load jobs whose result does not
depend on an existing target."""

from stratus.plans.fetch_sql import SNAPSHOT_NAME, USABLE
from stratus.plans.forecast_sql import DEDUPED_ROWS, flattened_rows_from

_ROWS = "city_name, forecast_time, temperature_celsius, pressure, wind_speed, description, snapshot_name, fetched_at, pos"

BACKFILL_FORECAST_TABLE = f"""WITH {DEDUPED_ROWS}
SELECT {_ROWS}, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date FROM deduped"""

# One stored document per snapshot name: the smallest usable body.
STORED_DOCUMENTS = f"""stored AS (
  SELECT snapshot_name, city, fetched_at, payload FROM (
    SELECT *, 'raw_weather_' || lower(city) || '_'
      || strftime(timezone('UTC', fetched_at), '%Y-%m-%d_%H%M%S') || '.json' AS snapshot_name
    FROM fetch_responses WHERE city IS NOT NULL AND {USABLE})
  QUALIFY row_number() OVER (PARTITION BY snapshot_name ORDER BY payload) = 1
)"""

EXTRACT_AND_STORE = f"WITH {STORED_DOCUMENTS} SELECT * FROM stored"

ARCHIVE_SNAPSHOT_FILES = r"""SELECT path, snapshot_name, modification_time,
  CAST(try_strptime(regexp_extract(snapshot_name,
    '(?s)^raw_weather_(.*)_(\d{4}-\d{2}-\d{2}_\d{6})\.json$', 2), '%Y-%m-%d_%H%M%S') AS DATE) AS fetch_date,
  CAST(strlen(content) AS BIGINT) AS content_bytes, sha256(content) AS content_sha256
FROM forecast_snapshots"""

TRANSFORM_LATEST_SNAPSHOT = """WITH chosen AS (
  SELECT * FROM forecast_snapshots ORDER BY modification_time DESC, path LIMIT 1),
""" + flattened_rows_from("chosen") + """
SELECT city_name, forecast_time, temperature_celsius, pressure, wind_speed, description, path
FROM rows QUALIFY row_number() OVER (PARTITION BY forecast_time ORDER BY pos) = 1"""

__all__ = ["BACKFILL_FORECAST_TABLE", "STORED_DOCUMENTS", "EXTRACT_AND_STORE",
           "TRANSFORM_LATEST_SNAPSHOT", "SNAPSHOT_NAME"]
