-- uses: national_records
SELECT release_id, source_table, jurisdiction, sex, age_group, financial_year, year_end,
       offender_count, rate_per_100000_age_10_plus,
       offender_count - lag(offender_count) OVER series AS yoy_count,
       100 * yoy_count / nullif(lag(offender_count) OVER series, 0) AS yoy_pct,
       (offender_count + lag(offender_count) OVER series + lag(offender_count, 2) OVER series) / 3
           AS avg_3yr,
       year_end = max(year_end) OVER (PARTITION BY release_id, source_table) AS is_latest
FROM national_records
WHERE source_table IN ('Table 8', 'Table 20')
   OR source_table = 'Table 1' AND offence_level = 'total'
WINDOW series AS (
    PARTITION BY release_id, source_table, jurisdiction, sex ORDER BY year_end, financial_year
)
