-- status_quality_report: reference SQL (DuckDB) over the landing tables.
WITH g AS (
  SELECT station_id, bikes_available, docks_available, time, release, count(*) AS n
  FROM status_readings GROUP BY ALL
),
st AS (SELECT station_id AS sid, max(dockcount) AS max_docks FROM station_snapshots GROUP BY station_id)
SELECT release, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS repeated,
  CAST(sum(CASE WHEN (CASE WHEN regexp_full_match(time, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}|\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           THEN try_strptime(replace(time, '/', '-'), '%Y-%m-%d %H:%M:%S') END) IS NULL THEN n ELSE 0 END) AS BIGINT) AS bad_time,
  CAST(sum(CASE WHEN bikes_available IS NULL OR docks_available IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_counts,
  CAST(sum(CASE WHEN bikes_available < 0 OR docks_available < 0 THEN n ELSE 0 END) AS BIGINT) AS negative_counts,
  CAST(sum(CASE WHEN sid IS NULL THEN n ELSE 0 END) AS BIGINT) AS unknown_station,
  CAST(sum(CASE WHEN bikes_available + docks_available > max_docks THEN n ELSE 0 END) AS BIGINT) AS over_capacity
FROM g LEFT JOIN st ON st.sid = g.station_id
GROUP BY release
