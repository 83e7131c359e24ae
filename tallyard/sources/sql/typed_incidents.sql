WITH trimmed AS (
    SELECT year,
           regexp_replace(COLUMNS(* EXCLUDE (year)), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
    FROM lga_incidents
    WHERE list_count([year::VARCHAR, *COLUMNS(* EXCLUDE (year))]) > 0
)
SELECT * EXCLUDE (incidents_recorded, rate_per_100_000_population),
       try_cast(regexp_extract(incidents_recorded, '^[+-]?\d{1,12}$') AS BIGINT) AS n,
       try_cast(regexp_extract(rate_per_100_000_population, '^[+-]?\d{1,12}(\.\d+)?$') AS DOUBLE)
           AS rate
FROM trimmed
