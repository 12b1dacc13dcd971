-- missing_weather_days: reference SQL (DuckDB) over the landing tables.
WITH docs AS (SELECT DISTINCT path, body FROM weather_docs),
usable AS (
  SELECT path, body FROM docs
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
             AND coalesce(json_type(json_extract(body, '$.hourly.data')), '') = 'ARRAY'
             AND json_array_length(json_extract(body, '$.hourly.data')) > 0
        ELSE false END
),
cal AS (
  SELECT CAST(d AS DATE) AS date, city FROM locations, range(DATE '2023-09-01', DATE '2025-09-10', INTERVAL 1 DAY) t(d)
),
have AS (
  SELECT DISTINCT CAST(try_strptime(substr(path, 1, 10), '%Y-%m-%d') AS DATE) AS date,
         regexp_extract(path, 'weather_(.*)\.json$', 1) AS city
  FROM usable
),
missing AS (SELECT date, city FROM cal ANTI JOIN have USING (date, city))
SELECT * FROM missing
