"""Reference SQL (DuckDB dialect) for the fetch-log jobs.

DuckDB writes a space in a URL as '%20' where Spark writes '+', and its
``lower`` stands in for case folding (the same for names without
characters such as 'ß' that fold to several letters).
"""

from stratus.plans.forecast_sql import PARSED_DOCUMENTS

USABLE = """(coalesce(status = 200, false) AND CASE
  WHEN coalesce(json_valid(payload), false) THEN CASE
    WHEN json_type(payload) = 'OBJECT' THEN json_array_length(json_keys(payload)) > 0
    ELSE false END
  ELSE false END)"""

REQUEST_URL = """SELECT city_id, city,
  'https://api.forecast.invalid/data/2.5/forecast?q=' || replace(url_encode(city), '%20', '+') AS url
FROM forecast_cities"""

DROP_EMPTY_PAYLOADS = f"SELECT * FROM fetch_responses WHERE {USABLE}"

SNAPSHOT_NAME = """SELECT city, fetched_at,
  'raw_weather_' || lower(city) || '_' || strftime(timezone('UTC', fetched_at), '%Y-%m-%d_%H%M%S') || '.json'
  AS snapshot_name
FROM fetch_responses WHERE city IS NOT NULL"""

PARSE_PAYLOADS = "WITH " + PARSED_DOCUMENTS.format(source="""(
  SELECT row_number() OVER () AS path, city AS snapshot_name, fetched_at AS modification_time,
         0 AS length, payload AS content
  FROM fetch_responses WHERE payload IS NOT NULL)""") + """
SELECT snapshot_name AS city, modification_time AS fetched_at, is_corrupt,
  CASE WHEN NOT is_corrupt THEN json_extract_string(doc, '$.city.name') END AS city_name,
  CASE WHEN NOT is_corrupt AND json_type(doc, '$.list') = 'ARRAY'
       THEN CAST(json_array_length(doc, '$.list') AS INTEGER) END AS entry_count
FROM parsed"""

REDACT_FETCH_ERRORS = r"""SELECT city, fetched_at, status,
  regexp_replace(error, '(appid=)[^&\s''")]*', '\1***', 'g') AS error
FROM fetch_responses WHERE error IS NOT NULL"""

FETCH_FAILURE_REPORT = f"""SELECT city, count(*) AS requests,
  count(*) FILTER (WHERE {USABLE}) AS ok,
  count(*) FILTER (WHERE status = 200 AND NOT {USABLE}) AS bad_body,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
  count(*) FILTER (WHERE status IS NULL) AS connection_errors
FROM fetch_responses GROUP BY city"""

FETCH_OUTAGE_PERIODS = f"""WITH r AS (
  SELECT DISTINCT city, fetched_at, status, payload, error FROM fetch_responses WHERE city IS NOT NULL),
u AS (SELECT city, fetched_at, {USABLE} AS usable FROM r),
g AS (SELECT *, sum(CASE WHEN usable THEN 1 ELSE 0 END) OVER (
        PARTITION BY city ORDER BY fetched_at, usable DESC ROWS UNBOUNDED PRECEDING) AS grp FROM u)
SELECT city, min(fetched_at) AS outage_start, max(fetched_at) AS outage_end, count(*) AS failures
FROM g WHERE NOT usable GROUP BY city, grp"""

DUPLICATE_CITY_REQUESTS = """SELECT city_key, list_sort(list(city_id)) AS city_ids, count(*) AS rows
FROM (SELECT city_id, lower(nfc_normalize(trim(city))) AS city_key FROM forecast_cities)
GROUP BY city_key HAVING count(*) >= 2"""

CITY_NAME_MISMATCH = f"""SELECT city, fetched_at, response_city_name FROM (
  SELECT city, fetched_at,
    CASE WHEN {USABLE} THEN json_extract_string(payload, '$.city.name') END AS response_city_name
  FROM fetch_responses WHERE {USABLE} AND city IS NOT NULL)
WHERE response_city_name IS NULL
   OR lower(nfc_normalize(trim(response_city_name))) <> lower(nfc_normalize(trim(city)))"""

CITIES_NEVER_FETCHED = f"""SELECT city_id, city FROM forecast_cities c WHERE active AND NOT EXISTS (
  SELECT 1 FROM fetch_responses r WHERE r.city = c.city AND {USABLE})"""
