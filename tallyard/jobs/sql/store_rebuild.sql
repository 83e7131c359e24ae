-- uses: profiled_rows, typed_youth, national_records
WITH names AS (
    SELECT unnest([detail_table, totals_table]) AS table_name FROM state_products
    UNION ALL
    SELECT unnest(['offenders_age_sex', 'youth_metrics', 'national_offenders', 'data_requests'])
), stored AS (
    SELECT table_name, year, n FROM profiled_rows
    UNION ALL SELECT 'youth_metrics', year, NULL FROM typed_youth
    UNION ALL SELECT 'national_offenders', year_end, offender_count FROM national_records
    UNION ALL SELECT 'data_requests', year(requested_at)::INTEGER, NULL FROM data_requests
)
SELECT names.table_name, count(stored.table_name) AS row_count, sum(n)::BIGINT AS count_sum,
       min(year) AS min_year, max(year) AS max_year
FROM names LEFT JOIN stored ON names.table_name = stored.table_name
GROUP BY names.table_name
