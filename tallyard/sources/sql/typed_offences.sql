WITH trimmed AS (
    SELECT year,
           regexp_replace(COLUMNS(* EXCLUDE (year, published_at)),
                          '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
           published_at
    FROM lga_offences
    WHERE list_count([year::VARCHAR, *COLUMNS(* EXCLUDE (year, published_at))]) > 0
)
SELECT * REPLACE (
    try_cast(regexp_extract(offence_count, '^[+-]?\d{1,12}$') AS BIGINT) AS offence_count,
    try_cast(regexp_extract(rate_per_100_000_population, '^[+-]?\d{1,12}(\.\d+)?$') AS DOUBLE)
        AS rate_per_100_000_population
)
FROM trimmed
