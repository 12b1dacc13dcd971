-- empty_station_episodes: reference SQL (DuckDB) over the landing tables.
WITH readings AS (
  SELECT DISTINCT station_id, bikes_available, docks_available, reading_time
  FROM (SELECT station_id, bikes_available, docks_available,
          CASE WHEN regexp_full_match(time, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}|\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           THEN try_strptime(replace(time, '/', '-'), '%Y-%m-%d %H:%M:%S') END AS reading_time
        FROM status_readings)
  WHERE reading_time IS NOT NULL
),
o AS (
  SELECT station_id, reading_time, bikes_available = 0 AS empty,
         row_number() OVER w AS pos, lead(reading_time) OVER w AS next_time,
         lag(bikes_available = 0) OVER w AS prev_empty
  FROM readings WHERE bikes_available IS NOT NULL
  WINDOW w AS (PARTITION BY station_id ORDER BY reading_time, bikes_available, docks_available NULLS FIRST)
),
m AS (
  SELECT *, sum(CASE WHEN empty AND NOT coalesce(prev_empty, false) THEN 1 ELSE 0 END)
              OVER (PARTITION BY station_id ORDER BY pos) AS run
  FROM o
)
SELECT station_id, min(reading_time) AS started, max(reading_time) AS ended, count(*) AS readings,
       arg_max_null(next_time, pos) AS recovered
FROM m WHERE empty GROUP BY station_id, run
