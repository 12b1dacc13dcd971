-- forecast_error_by_lead: reference SQL (DuckDB) over the landing tables.
WITH docs AS (SELECT DISTINCT path, body FROM weather_docs),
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
f AS (SELECT DISTINCT ON (run_id, city, date, time) * FROM forecast_rows),
j AS (
  SELECT CAST(date_diff('hour', strptime(substr(f.run_id, 1, 13), '%Y-%m-%d-%H'),
                        strptime(f.date || ' ' || f.time, '%Y-%m-%d %H:%M')) AS INTEGER) AS lead,
         f.temperature AS ft, w.temperature AS wt, f.humidity AS fh, w.humidity AS wh
  FROM f JOIN weather w ON w.city = f.city AND w.ts = strptime(f.date || ' ' || f.time, '%Y-%m-%d %H:%M')
)
SELECT lead, count(*) FILTER (WHERE ft IS NOT NULL AND wt IS NOT NULL) AS matched,
       avg(abs(ft - wt)) FILTER (WHERE ft IS NOT NULL AND wt IS NOT NULL) AS mae_temperature,
       avg(abs(fh - wh)) FILTER (WHERE ft IS NOT NULL AND wt IS NOT NULL AND fh IS NOT NULL AND wh IS NOT NULL) AS mae_humidity
FROM j GROUP BY lead HAVING count(*) FILTER (WHERE ft IS NOT NULL AND wt IS NOT NULL) > 0
