-- uses: dated_offences
WITH cells AS (
    SELECT year, offence_division, sum(n) AS printed,
           first(n ORDER BY published_at, n DESC NULLS LAST) AS earliest,
           first(n ORDER BY published_at DESC, n DESC NULLS LAST) AS latest
    FROM dated_offences
    GROUP BY year, local_government_area, suburb, offence_division, offence_subdivision,
             offence_subgroup, investigation_status, family_incident_flag
)
SELECT year, offence_division, count(*) AS cells,
       count(*) FILTER (earliest IS DISTINCT FROM latest) AS revised_cells,
       sum(earliest)::BIGINT AS first_count, sum(latest)::BIGINT AS current_count,
       sum(printed)::BIGINT AS printed_count,
       100 * (current_count - first_count) / nullif(first_count, 0) AS revision_pct,
       100 * (printed_count - current_count) / nullif(current_count, 0) AS repeated_pct
FROM cells
GROUP BY year, offence_division
