-- uses: dated_offences
SELECT year,
       CASE grouping(offence_division, offence_subdivision, offence_subgroup)
            WHEN 0 THEN 'subgroup' WHEN 1 THEN 'subdivision' WHEN 3 THEN 'division' ELSE 'total'
       END AS offence_level,
       offence_division, offence_subdivision, offence_subgroup,
       sum(n)::BIGINT AS measure_count, sum(rate) AS rate_per_100000,
       count(DISTINCT nullif(local_government_area, '')) AS areas,
       count(DISTINCT (local_government_area, suburb))
           FILTER (local_government_area <> '' AND suburb <> '') AS suburbs
FROM dated_offences
GROUP BY year, ROLLUP (offence_division, offence_subdivision, offence_subgroup)
