-- city_centroids: reference SQL (DuckDB) over the landing tables.
WITH versions AS (
  SELECT station_id, name, lat, long, dockcount, landmark, CAST(try_strptime(split_part(installation, ' ', 1), '%-m/%-d/%Y') AS DATE) AS installed
  FROM (SELECT DISTINCT station_id, name, lat, long, dockcount, landmark, installation FROM station_snapshots)
)
SELECT landmark, avg(lat) AS latitude, avg(long) AS longitude, count(*) AS versions FROM versions GROUP BY landmark
