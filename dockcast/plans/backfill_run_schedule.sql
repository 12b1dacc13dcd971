-- backfill_run_schedule: reference SQL (DuckDB) over the landing tables.
WITH RECURSIVE docs AS (SELECT DISTINCT path, body FROM weather_docs),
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
missing AS (SELECT date, city FROM cal ANTI JOIN have USING (date, city)),
per AS (SELECT date, count(*) AS n, row_number() OVER (ORDER BY date) AS i FROM missing GROUP BY date),
walk AS (
  SELECT i, date, 1 AS run, n AS used FROM per WHERE i = 1
  UNION ALL
  SELECT p.i, p.date,
         CASE WHEN w.used + p.n <= 1000 THEN w.run ELSE w.run + 1 END,
         CASE WHEN w.used + p.n <= 1000 THEN w.used + p.n ELSE p.n END
  FROM walk w JOIN per p ON p.i = w.i + 1
)
SELECT m.date, m.city, CAST(w.run AS INTEGER) AS run FROM missing m JOIN walk w ON w.date = m.date
