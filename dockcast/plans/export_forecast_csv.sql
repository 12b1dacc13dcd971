-- export_forecast_csv: reference SQL (DuckDB) over the landing tables.
SELECT DISTINCT run_id, city, date, time, temperature, humidity, visibility, pressure, precip_intensity, wind_speed
FROM forecast_rows
