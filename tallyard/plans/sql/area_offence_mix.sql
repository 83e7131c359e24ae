-- uses: dated_offences
SELECT year, local_government_area, offence_division, sum(n)::BIGINT AS measure_count,
       100 * sum(n) / nullif(sum(sum(n)) OVER (PARTITION BY year, local_government_area), 0)
           AS share_pct
FROM dated_offences
WHERE local_government_area <> ''
GROUP BY year, local_government_area, offence_division
