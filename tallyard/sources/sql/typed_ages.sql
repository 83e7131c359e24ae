WITH trimmed AS (
    SELECT year,
           regexp_replace(COLUMNS(* EXCLUDE (year)), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
    FROM offenders_age_sex
    WHERE list_count([year::VARCHAR, *COLUMNS(* EXCLUDE (year))]) > 0
)
SELECT year, police_region, sex, age_group,
       try_cast(regexp_extract(alleged_offender_incidents, '^[+-]?\d{1,12}$') AS BIGINT) AS n,
       try_cast(regexp_extract(rate_per_100_000_population_10_years_and_older,
                               '^[+-]?\d{1,12}(\.\d+)?$') AS DOUBLE) AS rate,
       coalesce(age_group SIMILAR TO '(10-11|12-14|15-17|10-17|10 - 17) years|0*1[0-7]', false)
           AS youth
FROM trimmed
