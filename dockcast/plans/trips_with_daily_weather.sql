-- trips_with_daily_weather: reference SQL (DuckDB) over the landing tables.
WITH trips_d AS (SELECT DISTINCT ON (trip_id) * FROM trips),
matched AS (
  SELECT t.trip_id, CAST(try_strptime(split_part(t.start_date, ' ', 1), '%-m/%-d/%Y') AS DATE) AS date, t.start_station, CASE WHEN regexp_full_match(regexp_replace(t.zip_code, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(t.zip_code, '^\s+|\s+$', '', 'g') AS INTEGER) END AS zip, t.release
  FROM trips_d t
),
dw AS (
  SELECT DISTINCT ON (zip, date) TRY_CAST(zip AS INTEGER) AS zip, CAST(try_strptime(split_part(date, ' ', 1), '%-m/%-d/%Y') AS DATE) AS date, mean_temperature_f
  FROM daily_weather
),
tw AS (
  SELECT m.*, dw.mean_temperature_f, dw.zip IS NOT NULL AS has_match
  FROM matched m LEFT JOIN dw ON dw.zip = m.zip AND dw.date = m.date
)
SELECT trip_id, date, start_station, zip, mean_temperature_f FROM tw
