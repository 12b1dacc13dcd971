-- station_version_history: reference SQL (DuckDB) over the landing tables.
WITH stations AS (
  SELECT DISTINCT ON (station_id, release)
    station_id, release, name, lat AS latitude, long AS longitude, dockcount AS dock_count,
    replace(landmark, ' ', '_') AS city, CAST(try_strptime(split_part(installation, ' ', 1), '%-m/%-d/%Y') AS DATE) AS installed
  FROM station_snapshots
),
m AS (
  SELECT *, CASE WHEN row(name, latitude, longitude, dock_count, city, installed)
                      IS DISTINCT FROM lag(row(name, latitude, longitude, dock_count, city, installed))
                      OVER (PARTITION BY station_id ORDER BY release) THEN 1 ELSE 0 END AS start
  FROM stations
),
v AS (SELECT *, sum(start) OVER (PARTITION BY station_id ORDER BY release) AS version FROM m)
SELECT station_id, min(release) AS first_release, max(release) AS last_release,
       first(name) AS name, first(latitude) AS latitude, first(longitude) AS longitude,
       first(dock_count) AS dock_count, first(city) AS city, first(installed) AS installed
FROM v GROUP BY station_id, version
