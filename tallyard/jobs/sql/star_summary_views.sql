-- uses: area_rows, state_products, national_records
SELECT 'Unique offenders' AS product, release_id, jurisdiction, year_end AS year,
       first(offender_count ORDER BY source_table[7:]::INTEGER, financial_year) AS measure_count
FROM national_records
WHERE offence_level = 'total' AND sex = 'Persons' AND age_group = 'All ages 10+'
GROUP BY ALL
UNION ALL
SELECT product, NULL, NULL, year, sum(n)::BIGINT
FROM area_rows JOIN state_products USING (product)
GROUP BY product, year
