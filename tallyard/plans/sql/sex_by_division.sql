-- uses: typed_offenders
SELECT year, sex, offence_division, sum(n)::BIGINT AS measure_count
FROM typed_offenders
WHERE year = (SELECT max(year) FROM lga_offenders) AND lower(sex) IN ('males', 'females')
GROUP BY ALL
