-- forecast_run_completeness: reference SQL (DuckDB) over the landing tables.
WITH f AS (SELECT DISTINCT ON (run_id, city, date, time) * FROM forecast_rows),
per AS (
  SELECT run_id, city, count(*) AS hours,
         count(*) FILTER (WHERE temperature IS NULL OR humidity IS NULL OR visibility IS NULL OR pressure IS NULL
                          OR precip_intensity IS NULL OR wind_speed IS NULL) AS nulls
  FROM f GROUP BY ALL
)
SELECT run_id, count(*) AS cities, (SELECT count(*) FROM locations) AS expected_cities,
       CAST(sum(hours) AS BIGINT) AS rows, min(hours) AS min_hours, max(hours) AS max_hours,
       CAST(sum(nulls) AS BIGINT) AS rows_with_null,
       count(*) = (SELECT count(*) FROM locations) AND min(hours) = 48 AND sum(nulls) = 0 AS complete
FROM per GROUP BY run_id
