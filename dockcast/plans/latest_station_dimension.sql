-- latest_station_dimension: reference SQL (DuckDB) over the landing tables.
WITH stations AS (
  SELECT DISTINCT ON (station_id, release)
    station_id, release, name, lat AS latitude, long AS longitude, dockcount AS dock_count,
    replace(landmark, ' ', '_') AS city, CAST(try_strptime(split_part(installation, ' ', 1), '%-m/%-d/%Y') AS DATE) AS installed
  FROM station_snapshots
),
dim AS (
  SELECT * FROM stations QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY release DESC) = 1
)
SELECT * FROM dim
