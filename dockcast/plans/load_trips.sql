-- load_trips: reference SQL (DuckDB) over the landing tables.
WITH trips_d AS (SELECT DISTINCT ON (trip_id) * FROM trips)
SELECT trip_id, duration, try_strptime(start_date, '%-m/%-d/%Y %-H:%M') AS start_ts, start_station, start_terminal, try_strptime(end_date, '%-m/%-d/%Y %-H:%M') AS end_ts,
       end_station, end_terminal, bike_id, subscriber_type, CASE WHEN regexp_full_match(regexp_replace(zip_code, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(zip_code, '^\s+|\s+$', '', 'g') AS INTEGER) END AS zip, release
FROM trips_d
