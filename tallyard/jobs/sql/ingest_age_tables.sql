-- uses: typed_ages, typed_youth
SELECT source_table, year, police_region, sex, age_group, category, figure AS metric_value,
       rate AS rate_per_100000,
       coalesce(sex ILIKE 'total' OR age_group ILIKE 'total', false)::INTEGER AS is_total_row,
       youth::INTEGER AS is_youth
FROM (
    SELECT 'offenders_age_sex' AS source_table, *, n::DOUBLE AS figure FROM typed_ages
    UNION ALL BY NAME
    SELECT 'youth_metrics' AS source_table, * FROM typed_youth
)
