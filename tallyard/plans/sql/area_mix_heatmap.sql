-- uses: latest_area_rows, area_offence_mix
WITH chosen AS (
    SELECT local_government_area FROM latest_area_rows
    WHERE product = 'Recorded offences' AND rate IS NOT NULL
    ORDER BY rate DESC, row_no LIMIT 12
)
SELECT local_government_area, offence_division,
       regexp_replace(offence_division, '^[^ ]* ', '') AS short_label, measure_count,
       100 * measure_count
           / nullif(sum(measure_count) OVER (PARTITION BY local_government_area), 0) AS share_pct
FROM area_offence_mix SEMI JOIN chosen USING (local_government_area)
WHERE year = (SELECT max(year) FROM lga_offences) AND offence_division IS NOT NULL
