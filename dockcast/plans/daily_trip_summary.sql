-- daily_trip_summary: reference SQL (DuckDB) over the landing tables.
WITH trips_d AS (SELECT DISTINCT ON (trip_id) * FROM trips)
SELECT CAST(try_strptime(split_part(start_date, ' ', 1), '%-m/%-d/%Y') AS DATE) AS date, count(*) AS trips, CAST(median(duration) AS DOUBLE) AS median_duration
FROM trips_d GROUP BY ALL
