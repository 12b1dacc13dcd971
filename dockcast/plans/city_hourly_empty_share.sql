-- city_hourly_empty_share: reference SQL (DuckDB) over the landing tables.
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
per AS (
  SELECT d.city, h.ts, count(DISTINCT h.station_id) AS stations,
         count(DISTINCT CASE WHEN h.bikes_available = 0 THEN h.station_id END) AS empty_stations
  FROM hourly h JOIN dim d ON d.station_id = h.station_id
  WHERE h.bikes_available IS NOT NULL GROUP BY ALL
)
SELECT p.city, p.ts, p.stations, p.empty_stations, p.empty_stations / p.stations AS empty_share,
       w.temperature, w.precip_intensity
FROM per p LEFT JOIN weather w ON w.city = p.city AND w.ts = p.ts
