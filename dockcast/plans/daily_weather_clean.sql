-- daily_weather_clean: reference SQL (DuckDB) over the landing tables.
SELECT zip, CAST(try_strptime(split_part(date, ' ', 1), '%-m/%-d/%Y') AS DATE) AS date, max_temperature_f, mean_temperature_f, min_temperature_f,
       mean_humidity, mean_visibility_miles, mean_wind_speed_mph,
       CASE WHEN precipitation_in = 'T' THEN 0.0 ELSE TRY_CAST(precipitation_in AS DOUBLE) END AS precipitation_in,
       precipitation_in = 'T' AS trace, CASE WHEN events <> '' THEN events END AS events
FROM (SELECT DISTINCT ON (zip, date) * FROM daily_weather)
