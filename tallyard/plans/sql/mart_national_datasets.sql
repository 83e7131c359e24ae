-- uses: national_trend_yoy
SELECT dataset, 'Unique offenders' AS product, release_id, year_end AS year, financial_year,
       jurisdiction, sex, age_group AS age_band, offence_division, offender_count AS measure_count,
       rate_per_100000_age_10_plus AS rate_per_100000, yoy_pct
FROM (
    SELECT 'State totals' AS dataset, * EXCLUDE (sex) FROM national_records
    WHERE offence_level = 'total'
      AND (source_table = 'Table 6' OR source_table = 'Table 1' AND financial_year = '2024–25')
    UNION ALL BY NAME
    SELECT 'Home and nation trend' AS dataset, * EXCLUDE (sex) FROM national_trend_yoy
    WHERE source_table = 'Table 1' OR source_table = 'Table 8' AND sex = 'Persons'
    UNION ALL BY NAME
    SELECT 'Home sex' AS dataset, * EXCLUDE (yoy_pct) FROM national_trend_yoy
    WHERE source_table = 'Table 8' AND is_latest
    UNION ALL BY NAME
    SELECT 'Youth by state' AS dataset, * EXCLUDE (sex, yoy_pct) FROM national_trend_yoy
    WHERE source_table = 'Table 20' AND is_latest
    UNION ALL BY NAME
    SELECT 'Home youth trend' AS dataset, * EXCLUDE (sex) FROM national_trend_yoy
    WHERE source_table = 'Table 20' AND jurisdiction = 'Corvale'
    UNION ALL BY NAME
    SELECT 'Home principal offence' AS dataset, * EXCLUDE (sex),
           principal_offence AS offence_division
    FROM national_records
    WHERE source_table = 'Table 6' AND jurisdiction = 'Corvale' AND offence_level = 'division'
)
