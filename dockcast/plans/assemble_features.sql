-- assemble_features: reference SQL (DuckDB) over the landing tables.
WITH readings AS (
  SELECT DISTINCT station_id, bikes_available, docks_available, reading_time
  FROM (SELECT station_id, bikes_available, docks_available,
          CASE WHEN regexp_full_match(time, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}|\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           THEN try_strptime(replace(time, '/', '-'), '%Y-%m-%d %H:%M:%S') END AS reading_time
        FROM status_readings)
  WHERE reading_time IS NOT NULL
),
hourly AS (
  SELECT station_id, date_trunc('minute', reading_time) AS ts, bikes_available, docks_available
  FROM readings WHERE minute(reading_time) = 0
),
stations AS (
  SELECT DISTINCT ON (station_id, release)
    station_id, release, name, lat AS latitude, long AS longitude, dockcount AS dock_count,
    replace(landmark, ' ', '_') AS city, CAST(try_strptime(split_part(installation, ' ', 1), '%-m/%-d/%Y') AS DATE) AS installed
  FROM station_snapshots
),
dim AS (
  SELECT * FROM stations QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY release DESC) = 1
),
docs AS (SELECT DISTINCT path, body FROM weather_docs),
usable AS (
  SELECT path, body FROM docs
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
             AND coalesce(json_type(json_extract(body, '$.hourly.data')), '') = 'ARRAY'
             AND json_array_length(json_extract(body, '$.hourly.data')) > 0
        ELSE false END
),
entries AS (
  SELECT regexp_extract(path, 'weather_(.*)\.json$', 1) AS city,
         TRY_CAST(json_extract(body, '$.latitude') AS DOUBLE) AS latitude,
         TRY_CAST(json_extract(body, '$.longitude') AS DOUBLE) AS longitude,
         unnest(json_extract(body, '$.hourly.data[*]')) AS e
  FROM usable
),
candidates AS (
  SELECT city, latitude, longitude, epoch,
         timezone('America/Los_Angeles', to_timestamp(epoch)) AS ts,
         e->>'summary' AS summary,
         TRY_CAST(e->>'precipIntensity' AS DOUBLE) AS precip_intensity,
         TRY_CAST(e->>'precipProbability' AS DOUBLE) AS precip_probability,
         TRY_CAST(e->>'temperature' AS DOUBLE) AS temperature,
         TRY_CAST(e->>'apparentTemperature' AS DOUBLE) AS apparent_temperature,
         TRY_CAST(e->>'humidity' AS DOUBLE) AS humidity,
         TRY_CAST(e->>'windSpeed' AS DOUBLE) AS wind_speed,
         TRY_CAST(e->>'visibility' AS DOUBLE) AS visibility,
         TRY_CAST(e->>'pressure' AS DOUBLE) AS pressure
  FROM (SELECT *, TRY_CAST(e->>'time' AS BIGINT) AS epoch FROM entries)
  WHERE epoch IS NOT NULL
),
weather AS (
  SELECT city, ts, latitude, longitude, summary, precip_intensity, precip_probability, temperature,
         apparent_temperature, humidity, wind_speed, visibility, pressure
  FROM (SELECT * FROM candidates QUALIFY row_number() OVER (PARTITION BY city, ts ORDER BY epoch) = 1)
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND precip_intensity IS NOT NULL
    AND precip_probability IS NOT NULL AND temperature IS NOT NULL AND apparent_temperature IS NOT NULL
    AND humidity IS NOT NULL AND wind_speed IS NOT NULL AND visibility IS NOT NULL AND pressure IS NOT NULL
),
joined AS (
  SELECT DISTINCT h.station_id, h.ts, h.bikes_available, h.docks_available, d.dock_count, d.city,
         w.temperature, w.humidity, w.pressure, w.visibility, w.precip_intensity, w.wind_speed
  FROM hourly h JOIN dim d ON d.station_id = h.station_id JOIN weather w ON w.city = d.city AND w.ts = h.ts
),
stats AS (
  SELECT avg(temperature) AS temperature_mean, avg(humidity) AS humidity_mean, avg(pressure) AS pressure_mean,
         stddev_samp(temperature) AS temperature_sd, stddev_samp(humidity) AS humidity_sd,
         stddev_samp(pressure) AS pressure_sd, stddev_samp(visibility) AS visibility_sd,
         stddev_samp(precip_intensity) AS precipitation_sd, stddev_samp(wind_speed) AS wind_speed_sd
  FROM joined
),
training AS (
  SELECT t.*, CAST(isodow(t.ts) - 1 AS INTEGER) AS day_of_week,
         CASE WHEN t.temperature IS NULL THEN NULL WHEN s.temperature_sd IS NULL OR s.temperature_sd = 0 THEN 0.0 ELSE abs(t.temperature - s.temperature_mean) / s.temperature_sd END AS z_temperature,
         CASE WHEN t.humidity IS NULL THEN NULL WHEN s.humidity_sd IS NULL OR s.humidity_sd = 0 THEN 0.0 ELSE abs(t.humidity - s.humidity_mean) / s.humidity_sd END AS z_humidity,
         CASE WHEN t.pressure IS NULL THEN NULL WHEN s.pressure_sd IS NULL OR s.pressure_sd = 0 THEN 0.0 ELSE abs(t.pressure - s.pressure_mean) / s.pressure_sd END AS z_pressure,
         CASE WHEN t.visibility IS NULL THEN NULL WHEN s.visibility_sd IS NULL OR s.visibility_sd = 0 THEN 0.0 ELSE abs(t.visibility - 10.0) / s.visibility_sd END AS z_visibility,
         CASE WHEN t.precip_intensity IS NULL THEN NULL WHEN s.precipitation_sd IS NULL OR s.precipitation_sd = 0 THEN 0.0 ELSE abs(t.precip_intensity - 0.0) / s.precipitation_sd END AS z_precipitation,
         CASE WHEN t.wind_speed IS NULL THEN NULL WHEN s.wind_speed_sd IS NULL OR s.wind_speed_sd = 0 THEN 0.0 ELSE abs(t.wind_speed - 0.0) / s.wind_speed_sd END AS z_wind_speed,
         CASE WHEN t.bikes_available = 0 THEN 1.0 ELSE 0.0 END AS label
  FROM joined t, stats s
  WHERE t.bikes_available >= 0
)
SELECT station_id, ts, bikes_available, docks_available, label, list_transform(range(113), lambda i: CASE WHEN i < 100 AND i = station_id THEN 1.0 WHEN i = 100 THEN z_temperature WHEN i = 101 THEN z_humidity WHEN i = 102 THEN z_visibility WHEN i = 103 THEN z_pressure WHEN i = 104 THEN z_precipitation WHEN i = 105 THEN z_wind_speed WHEN i = 106 + day_of_week THEN 1.0 ELSE 0.0 END) AS features FROM training
