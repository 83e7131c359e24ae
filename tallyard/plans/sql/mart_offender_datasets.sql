-- uses: age_sex_trends, youth_vs_adult, youth_single_age, principal_offence_totals
SELECT dataset, 'Alleged offender incidents' AS product, year, sex, age_group, age_band,
       offence_division, offence_subdivision, measure_count
FROM (
    SELECT 'Alleged offender age-sex' AS dataset, * FROM age_sex_trends
    UNION ALL BY NAME
    SELECT 'Youth vs adult' AS dataset, year, age_band, known_age_count AS measure_count
    FROM youth_vs_adult WHERE known_age_count IS NOT NULL
    UNION ALL BY NAME
    SELECT 'Youth single year of age' AS dataset, *, age::VARCHAR AS age_group FROM youth_single_age
    UNION ALL BY NAME
    SELECT 'Principal alleged offender offence' AS dataset, * FROM principal_offence_totals
)
