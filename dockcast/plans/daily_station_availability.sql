-- daily_station_availability: reference SQL (DuckDB) over the landing tables.
WITH readings AS (
  SELECT DISTINCT station_id, bikes_available, docks_available, reading_time
  FROM (SELECT station_id, bikes_available, docks_available,
          CASE WHEN regexp_full_match(time, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}|\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           THEN try_strptime(replace(time, '/', '-'), '%Y-%m-%d %H:%M:%S') END AS reading_time
        FROM status_readings)
  WHERE reading_time IS NOT NULL
),
stations AS (
  SELECT DISTINCT ON (station_id, release)
    station_id, release, name, lat AS latitude, long AS longitude, dockcount AS dock_count,
    replace(landmark, ' ', '_') AS city, CAST(try_strptime(split_part(installation, ' ', 1), '%-m/%-d/%Y') AS DATE) AS installed
  FROM station_snapshots
),
dated AS (
  SELECT r.*, CAST(reading_time AS DATE) AS date, CASE WHEN CAST(reading_time AS DATE) <= DATE '2024-02-29' THEN '202402' WHEN CAST(reading_time AS DATE) <= DATE '2024-08-31' THEN '202408' ELSE '202508' END AS release FROM readings r
),
named AS (
  SELECT d.*, s.name FROM dated d LEFT JOIN stations s ON s.station_id = d.station_id AND s.release = d.release
)
SELECT date, name, CAST(median(bikes_available) AS DOUBLE) AS bikes_median,
       CAST(median(docks_available) AS DOUBLE) AS docks_median,
       avg(CASE WHEN bikes_available IS NULL THEN NULL WHEN bikes_available = 0 THEN 1.0 ELSE 0.0 END) AS no_bikes_share,
       avg(CASE WHEN docks_available IS NULL THEN NULL WHEN docks_available = 0 THEN 1.0 ELSE 0.0 END) AS no_docks_share,
       count(*) AS samples
FROM named GROUP BY date, name
