-- weather_doc_rejects: reference SQL (DuckDB) over the landing tables.
WITH docs AS (SELECT DISTINCT path, body FROM weather_docs)
SELECT path, reason FROM (
  SELECT path, CASE WHEN NOT json_valid(body) THEN 'not_json'
                    WHEN json_type(body) <> 'OBJECT'
                      OR coalesce(json_type(json_extract(body, '$.hourly.data')), '') <> 'ARRAY'
                      OR json_array_length(json_extract(body, '$.hourly.data')) = 0 THEN 'no_hourly_data' END AS reason
  FROM docs
) WHERE reason IS NOT NULL
