-- uses: known_sex_ages
SELECT year, age_band, sum(n) FILTER (age_group NOT ILIKE '%unknown%')::BIGINT AS known_age_count,
       sum(n)::BIGINT AS all_ages_count
FROM known_sex_ages
GROUP BY ALL
