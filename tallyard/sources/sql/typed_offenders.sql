WITH trimmed AS (
    SELECT year,
           regexp_replace(COLUMNS(* EXCLUDE (year)), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
    FROM lga_offenders
    WHERE list_count([year::VARCHAR, *COLUMNS(* EXCLUDE (year))]) > 0
)
SELECT * EXCLUDE (alleged_offender_incidents, rate_per_100_000_population_10_years_and_older),
       try_cast(regexp_extract(alleged_offender_incidents, '^[+-]?\d{1,12}$') AS BIGINT) AS n,
       try_cast(regexp_extract(rate_per_100_000_population_10_years_and_older,
                               '^[+-]?\d{1,12}(\.\d+)?$') AS DOUBLE) AS rate
FROM trimmed
