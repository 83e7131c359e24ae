-- uses: typed_offences, typed_incidents, typed_offenders, typed_ages, typed_totals
-- uses: state_products, printed_records
SELECT 'lga_offences' AS table_name, year, offence_count AS n, rate_per_100_000_population AS rate,
       [year::VARCHAR, local_government_area, suburb, offence_division, offence_subdivision,
        offence_subgroup, investigation_status, coalesce(family_incident_flag, '')] AS row_key
FROM typed_offences
UNION ALL
SELECT 'lga_incidents', year, n, rate,
       [year::VARCHAR, local_government_area, suburb, offence_division, offence_subdivision,
        offence_subgroup, charge_status, coalesce(family_incident_flag, '')]
FROM typed_incidents
UNION ALL
SELECT 'lga_offenders', year, n, rate,
       [year::VARCHAR, local_government_area, suburb, offence_division, offence_subdivision,
        coalesce(offence_group, ''), sex, outcome]
FROM typed_offenders
UNION ALL
SELECT 'offenders_age_sex', year, n, rate, [year::VARCHAR, police_region, sex, age_group]
FROM typed_ages
UNION ALL
SELECT totals_table, year, n, rate, [year::VARCHAR, local_government_area, police_region]
FROM typed_totals JOIN state_products USING (product)
UNION ALL
SELECT CASE source_table WHEN 'Table 20' THEN 'national_youth' ELSE 'national_trend' END,
       year_end, offender_count, rate_per_100000_age_10_plus,
       [release_id::VARCHAR, source_table, financial_year, jurisdiction, sex]
FROM printed_records
WHERE source_table <> 'Table 6' AND offence_level = 'total'
