-- uses: dated_offences, typed_incidents, known_sex_ages, area_rows
WITH offences AS (
    SELECT year, sum(rate) AS offence_rate, sum(n) AS offences FROM dated_offences GROUP BY year
), incidents AS (
    SELECT year, nullif(sum(n), 0) AS incidents,
           sum(n) FILTER (charge_status = 'Unsolved') AS unsolved
    FROM typed_incidents GROUP BY year
), young AS (
    SELECT year, 100 * sum(n) FILTER (youth) / nullif(sum(n), 0) AS youth_pct
    FROM known_sex_ages GROUP BY year
), pressed AS (
    SELECT year, first(local_government_area ORDER BY rate DESC, row_no) AS top_area,
           max(rate) AS top_area_rate
    FROM area_rows
    WHERE product = 'Alleged offender incidents' AND rate IS NOT NULL
    GROUP BY year
)
SELECT year, offence_rate, offences / incidents AS offences_per_incident,
       100 * unsolved / incidents AS unsolved_pct, youth_pct, top_area, top_area_rate
FROM offences
LEFT JOIN incidents USING (year) LEFT JOIN young USING (year) LEFT JOIN pressed USING (year)
