WITH choices AS (
    SELECT file_name, count(*) AS fetches,
           coalesce(first(fetch_id ORDER BY fetched_at, fetch_id) FILTER (strlen(body) > 1000),
                    last(fetch_id ORDER BY fetched_at, fetch_id) FILTER (body IS NOT NULL))
               AS fetch_id
    FROM source_files GROUP BY file_name
)
SELECT file_name, fetch_id, strlen(body) AS bytes, bytes > 1000 AS complete, fetches
FROM choices JOIN source_files USING (file_name, fetch_id)
