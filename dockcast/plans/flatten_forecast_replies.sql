-- flatten_forecast_replies: reference SQL (DuckDB) over the landing tables.
SELECT run_id, city, date, time, temperature, humidity, visibility, pressure, precip_intensity, wind_speed
FROM (SELECT DISTINCT ON (run_id, city, date, time) * FROM forecast_rows)
