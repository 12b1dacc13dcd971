-- preview_status: reference SQL (DuckDB) over the landing tables.
WITH readings AS (
  SELECT DISTINCT station_id, bikes_available, docks_available, reading_time
  FROM (SELECT station_id, bikes_available, docks_available,
          CASE WHEN regexp_full_match(time, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}|\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           THEN try_strptime(replace(time, '/', '-'), '%Y-%m-%d %H:%M:%S') END AS reading_time
        FROM status_readings)
  WHERE reading_time IS NOT NULL
),
hourly AS (
  SELECT station_id, date_trunc('minute', reading_time) AS ts, bikes_available, docks_available
  FROM readings WHERE minute(reading_time) = 0
)
SELECT * FROM hourly
ORDER BY station_id NULLS FIRST, ts NULLS FIRST, bikes_available NULLS FIRST, docks_available NULLS FIRST
LIMIT 40
