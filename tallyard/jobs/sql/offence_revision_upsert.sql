-- uses: dated_offences
SELECT year, local_government_area, suburb, offence_division, offence_subdivision, offence_subgroup,
       investigation_status, family_incident_flag, offence_count, rate AS rate_per_100000,
       published_at
FROM dated_offences
QUALIFY 1 = row_number() OVER (
    PARTITION BY year, local_government_area, suburb, offence_division, offence_subdivision,
                 offence_subgroup, investigation_status, family_incident_flag
    ORDER BY published_at DESC, n DESC NULLS LAST, rate DESC NULLS LAST
)
