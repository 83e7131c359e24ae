-- uses: profiled_rows
WITH names AS (
    SELECT unnest([detail_table, totals_table]) AS table_name FROM state_products
    UNION ALL
    SELECT unnest(['offenders_age_sex', 'national_trend', 'national_youth'])
)
SELECT table_name, count(row_key) AS row_count, count(row_key) - count(n) AS missing_count,
       count(*) FILTER (n < 0) AS negative_count, count(*) FILTER (rate < 0) AS negative_rate,
       count(row_key) - count(DISTINCT row_key) FILTER (list_count(row_key) = len(row_key))
           AS duplicate_keys,
       min(year) AS min_year, max(year) AS max_year
FROM names LEFT JOIN profiled_rows USING (table_name)
GROUP BY table_name
