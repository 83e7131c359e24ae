-- uses: area_offence_mix
SELECT * REPLACE (
    round(1000 * measure_count / nullif(sum(measure_count) OVER area, 0)) / 10 AS share_pct
)
FROM area_offence_mix
WHERE year = (SELECT max(year) FROM lga_offences)
WINDOW area AS (PARTITION BY local_government_area)
QUALIFY rank() OVER (area ORDER BY measure_count DESC NULLS LAST) = 1
