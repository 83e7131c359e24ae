-- uses: dated_offences, area_rows
SELECT year, count(DISTINCT offence_subgroup) AS subgroups, count(DISTINCT area) AS areas
FROM (
    SELECT year, offence_subgroup, NULL AS area FROM dated_offences
    UNION ALL
    SELECT year, NULL, local_government_area FROM area_rows WHERE product = 'Recorded offences'
)
GROUP BY year
