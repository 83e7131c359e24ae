-- uses: area_rows, typed_offenders
WITH metrics AS (
    SELECT year, 'area_count' AS view_name, local_government_area AS label,
           sum(n)::DOUBLE AS metric, 12 AS list_length
    FROM area_rows WHERE product = 'Recorded offences' GROUP BY ALL
    UNION ALL
    SELECT year, CASE product WHEN 'Recorded offences' THEN 'area_rate' ELSE 'offender_rate' END,
           local_government_area, avg(rate), 12
    FROM area_rows WHERE product IN ('Recorded offences', 'Alleged offender incidents') GROUP BY ALL
    UNION ALL
    SELECT year, 'principal_offence', offence_subdivision, sum(n), 10
    FROM typed_offenders WHERE year IS NOT NULL AND offence_subdivision IS NOT NULL GROUP BY ALL
)
SELECT year, view_name,
       row_number() OVER (
           PARTITION BY year, view_name ORDER BY round(metric, 9) DESC, label
       )::INTEGER AS rank_no,
       label, metric
FROM metrics
WHERE metric IS NOT NULL
QUALIFY rank_no <= list_length
