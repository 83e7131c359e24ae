-- uses: known_sex_ages
WITH labels AS (
    SELECT ['10-11 years', '12-14 years', '15-17 years', '18-19 years']
           || [format('{}-{} years', age, age + 4) FOR age IN range(20, 75, 5)]
           || ['75 years and over'] AS bands
), bands AS (
    SELECT generate_subscripts(bands, 1)::INTEGER AS band_no, unnest(bands) AS age_group FROM labels
)
SELECT year, band_no, age_group, (band_no <= 3)::INTEGER AS is_youth,
       coalesce(sum(n) FILTER (lower(sex) = 'males'), 0)::BIGINT AS males,
       coalesce(sum(n) FILTER (lower(sex) = 'females'), 0)::BIGINT AS females,
       coalesce(sum(n), 0)::BIGINT AS measure_count
FROM known_sex_ages JOIN bands USING (age_group)
WHERE year = (SELECT max(year) FROM offenders_age_sex)
GROUP BY ALL
