WITH trimmed AS (
    SELECT row_no, year,
           regexp_replace(COLUMNS(* EXCLUDE (row_no, year)),
                          '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
    FROM lga_totals
    WHERE list_count([year::VARCHAR, *COLUMNS(* EXCLUDE (row_no, product, year))]) > 0
)
SELECT * EXCLUDE (measure_count, rate_per_100_000_population),
       try_cast(regexp_extract(measure_count, '^[+-]?\d{1,12}$') AS BIGINT) AS n,
       try_cast(regexp_extract(rate_per_100_000_population, '^[+-]?\d{1,12}(\.\d+)?$') AS DOUBLE)
           AS rate,
       CASE WHEN police_region LIKE '%Metro%' OR local_government_area IN (
                SELECT local_government_area FROM lga_places WHERE metro_listed)
            THEN 'Metropolitan' ELSE 'Regional' END AS metro_regional
FROM trimmed
