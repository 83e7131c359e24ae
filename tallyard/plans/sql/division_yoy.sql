-- uses: dated_offences
WITH yearly AS (
    SELECT year, offence_division, sum(n)::BIGINT AS measure_count,
           lag(sum(n)::BIGINT) OVER (PARTITION BY offence_division ORDER BY year) AS prev_count
    FROM dated_offences
    GROUP BY year, offence_division
)
SELECT *, measure_count - prev_count AS yoy_count,
       round(1000 * yoy_count / nullif(prev_count, 0)) / 10 AS yoy_pct
FROM yearly
WHERE prev_count IS NOT NULL
