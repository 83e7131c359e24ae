-- uses: area_rows, dated_offences, state_products
WITH figures AS (
    SELECT product || ' by LGA' AS request_type, false AS by_division, year, local_government_area,
           NULL AS offence_division, sum(n)::BIGINT AS measure_count
    FROM area_rows JOIN state_products USING (product) GROUP BY ALL
    UNION ALL
    SELECT 'Recorded offences by offence division', true, year, local_government_area,
           offence_division, sum(n)::BIGINT
    FROM dated_offences
    WHERE local_government_area <> '' AND local_government_area NOT ILIKE 'total'
    GROUP BY ALL
), choices AS (
    SELECT *, unnest(list_distinct([local_government_area, 'All LGAs'])) AS lga FROM figures
)
SELECT form_id, wants_file, year, local_government_area, offence_division, measure_count
FROM (SELECT DISTINCT * FROM request_forms) JOIN choices USING (request_type, lga)
WHERE year BETWEEN start_year AND end_year
  AND (NOT by_division OR offence_category IS NULL OR offence_category IN ('', 'All categories')
       OR offence_category = offence_division)
