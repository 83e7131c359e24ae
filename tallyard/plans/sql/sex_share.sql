-- uses: known_sex_ages
SELECT year, sex, sum(n)::BIGINT AS measure_count,
       round(1000 * sum(n) / nullif(sum(sum(n)) OVER (PARTITION BY year), 0)) / 10 AS share_pct
FROM known_sex_ages
GROUP BY year, sex
