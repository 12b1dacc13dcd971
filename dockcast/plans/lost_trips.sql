-- lost_trips: reference SQL (DuckDB) over the landing tables.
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
station_hours AS (
  SELECT station_id, ts, bool_or(bikes_available = 0) AS empty FROM hourly WHERE bikes_available >= 0 GROUP BY ALL
),
starts AS (SELECT start_terminal AS station_id, try_strptime(start_date, '%-m/%-d/%Y %-H:%M') AS start_ts FROM trips_d),
with_departures AS (
  SELECT h.station_id, h.ts, h.empty, count(s.start_ts) AS departures
  FROM station_hours h LEFT JOIN starts s
    ON s.station_id = h.station_id AND s.start_ts >= h.ts AND s.start_ts < h.ts + INTERVAL 1 HOUR
  GROUP BY ALL
),
usual AS (
  SELECT station_id, dayofweek(ts) AS weekday, hour(ts) AS hour, avg(departures) AS departures
  FROM with_departures WHERE NOT empty GROUP BY ALL
)
SELECT e.station_id, count(*) AS empty_hours, count(*) FILTER (WHERE u.departures IS NULL) AS unknown_hours,
       coalesce(sum(u.departures), 0) AS expected_trips,
       CAST(coalesce(sum(e.departures) FILTER (WHERE u.departures IS NOT NULL), 0) AS BIGINT) AS actual_trips
FROM with_departures e LEFT JOIN usual u
  ON u.station_id = e.station_id AND u.weekday = dayofweek(e.ts) AND u.hour = hour(e.ts)
WHERE e.empty GROUP BY e.station_id
