-- hourly_empty_profile: reference SQL (DuckDB) over the landing tables.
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
SELECT station_id, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS readings,
       avg(CASE WHEN bikes_available IS NULL THEN NULL WHEN bikes_available = 0 THEN 1.0 ELSE 0.0 END) AS no_bikes_share,
       avg(CASE WHEN docks_available IS NULL THEN NULL WHEN docks_available = 0 THEN 1.0 ELSE 0.0 END) AS no_docks_share
FROM hourly GROUP BY ALL
