-- uses: known_sex_ages
SELECT year, sex, age_group, sum(n)::BIGINT AS measure_count, age_band
FROM known_sex_ages
GROUP BY ALL
