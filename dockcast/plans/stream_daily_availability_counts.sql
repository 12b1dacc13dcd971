-- stream_daily_availability_counts: reference SQL (DuckDB) over the landing tables.
WITH readings AS (
  SELECT DISTINCT station_id, bikes_available, docks_available, reading_time
  FROM (SELECT station_id, bikes_available, docks_available,
          CASE WHEN regexp_full_match(time, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}|\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           THEN try_strptime(replace(time, '/', '-'), '%Y-%m-%d %H:%M:%S') END AS reading_time
        FROM status_readings)
  WHERE reading_time IS NOT NULL
)
SELECT station_id, CAST(reading_time AS DATE) AS date, count(*) AS readings,
       count(*) FILTER (WHERE bikes_available = 0) AS no_bikes, count(*) FILTER (WHERE docks_available = 0) AS no_docks
FROM readings GROUP BY ALL
