-- uses: typed_offenders
SELECT year, offence_division, offence_subdivision, sum(n)::BIGINT AS measure_count,
       year = max(year) OVER () AS is_latest
FROM typed_offenders
WHERE year IS NOT NULL
GROUP BY year, offence_division, offence_subdivision
