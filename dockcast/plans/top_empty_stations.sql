-- top_empty_stations: reference SQL (DuckDB) over the landing tables.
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
),
stations AS (
  SELECT DISTINCT ON (station_id, release)
    station_id, release, name, lat AS latitude, long AS longitude, dockcount AS dock_count,
    replace(landmark, ' ', '_') AS city, CAST(try_strptime(split_part(installation, ' ', 1), '%-m/%-d/%Y') AS DATE) AS installed
  FROM station_snapshots
),
dim AS (
  SELECT * FROM stations QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY release DESC) = 1
),
per AS (
  SELECT h.station_id, d.city, d.name, count(*) AS readings,
         avg(CASE WHEN h.bikes_available = 0 THEN 1.0 ELSE 0.0 END) AS no_bikes_share
  FROM hourly h JOIN dim d ON d.station_id = h.station_id
  WHERE h.bikes_available IS NOT NULL GROUP BY ALL
)
SELECT city, CAST(rank AS INTEGER) AS rank, station_id, name, readings, no_bikes_share FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY no_bikes_share DESC, readings DESC, station_id) AS rank FROM per
) WHERE rank <= 10
