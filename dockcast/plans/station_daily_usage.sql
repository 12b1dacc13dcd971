-- station_daily_usage: reference SQL (DuckDB) over the landing tables.
WITH trips_d AS (SELECT DISTINCT ON (trip_id) * FROM trips),
readings AS (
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
),
moves AS (
  SELECT start_terminal AS station_id, CAST(try_strptime(split_part(start_date, ' ', 1), '%-m/%-d/%Y') AS DATE) AS date, 1 AS dep, 0 AS arr FROM trips_d
  UNION ALL
  SELECT end_terminal, CAST(try_strptime(split_part(end_date, ' ', 1), '%-m/%-d/%Y') AS DATE), 0, 1 FROM trips_d
),
flow AS (SELECT station_id, date, sum(dep) AS departures, sum(arr) AS arrivals FROM moves GROUP BY ALL),
avail AS (
  SELECT station_id, CAST(ts AS DATE) AS date, count(DISTINCT ts) AS hours_read,
         count(DISTINCT ts) FILTER (WHERE bikes_available = 0) AS empty_hours
  FROM hourly WHERE bikes_available IS NOT NULL GROUP BY ALL
)
SELECT coalesce(f.station_id, a.station_id) AS station_id, coalesce(f.date, a.date) AS date,
       CAST(coalesce(f.departures, 0) AS BIGINT) AS departures, CAST(coalesce(f.arrivals, 0) AS BIGINT) AS arrivals,
       CAST(coalesce(a.hours_read, 0) AS BIGINT) AS hours_read, CAST(coalesce(a.empty_hours, 0) AS BIGINT) AS empty_hours,
       CASE WHEN coalesce(a.hours_read, 0) = 0 THEN NULL ELSE a.empty_hours / a.hours_read END AS empty_share
FROM flow f FULL OUTER JOIN avail a ON a.station_id = f.station_id AND a.date = f.date
