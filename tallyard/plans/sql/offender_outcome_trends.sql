-- uses: typed_offenders
SELECT year, outcome, sum(n)::BIGINT AS measure_count
FROM typed_offenders
WHERE year IS NOT NULL
GROUP BY ALL
