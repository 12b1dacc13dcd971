-- station_release_changes: reference SQL (DuckDB) over the landing tables.
WITH stations AS (
  SELECT DISTINCT ON (station_id, release)
    station_id, release, name, lat AS latitude, long AS longitude, dockcount AS dock_count,
    replace(landmark, ' ', '_') AS city, CAST(try_strptime(split_part(installation, ' ', 1), '%-m/%-d/%Y') AS DATE) AS installed
  FROM station_snapshots
),
l AS (
  SELECT station_id, release,
         lag(release) OVER w IS NULL AS is_new,
         regexp_replace(name, '^\s+|\s+$', '', 'g') AS tname,
         lag(regexp_replace(name, '^\s+|\s+$', '', 'g')) OVER w AS prev_name,
         latitude, lag(latitude) OVER w AS prev_lat, longitude, lag(longitude) OVER w AS prev_long,
         dock_count, lag(dock_count) OVER w AS prev_docks
  FROM stations WINDOW w AS (PARTITION BY station_id ORDER BY release)
),
f AS (
  SELECT station_id, release, is_new,
         NOT is_new AND tname IS DISTINCT FROM prev_name AS name_changed,
         NOT is_new AND (latitude IS DISTINCT FROM prev_lat OR longitude IS DISTINCT FROM prev_long) AS location_changed,
         NOT is_new AND dock_count IS DISTINCT FROM prev_docks AS docks_changed
  FROM l
)
SELECT * FROM f WHERE is_new OR name_changed OR location_changed OR docks_changed
