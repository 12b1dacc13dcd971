-- quarantine_status_rows: reference SQL (DuckDB) over the landing tables.
SELECT station_id, bikes_available, docks_available, time, release, reason FROM (
  SELECT s.*, CASE WHEN (CASE WHEN regexp_full_match(time, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}|\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           THEN try_strptime(replace(time, '/', '-'), '%Y-%m-%d %H:%M:%S') END) IS NULL THEN 'bad_time'
                   WHEN k.sid IS NULL THEN 'unknown_station'
                   WHEN bikes_available IS NULL OR docks_available IS NULL THEN 'null_count'
                   WHEN bikes_available < 0 OR docks_available < 0 THEN 'negative_count' END AS reason
  FROM status_readings s LEFT JOIN (SELECT DISTINCT station_id AS sid FROM station_snapshots) k ON k.sid = s.station_id
) WHERE reason IS NOT NULL
