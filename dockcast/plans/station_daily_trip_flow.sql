-- station_daily_trip_flow: reference SQL (DuckDB) over the landing tables.
WITH trips_d AS (SELECT DISTINCT ON (trip_id) * FROM trips),
moves AS (
  SELECT start_terminal AS station_id, CAST(try_strptime(split_part(start_date, ' ', 1), '%-m/%-d/%Y') AS DATE) AS date, 1 AS dep, 0 AS arr FROM trips_d
  UNION ALL
  SELECT end_terminal, CAST(try_strptime(split_part(end_date, ' ', 1), '%-m/%-d/%Y') AS DATE), 0, 1 FROM trips_d
)
SELECT station_id, date, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM moves GROUP BY ALL
