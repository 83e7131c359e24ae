-- uses: typed_offences
SELECT row_number() OVER (
           ORDER BY offence_division, offence_subdivision NULLS FIRST, offence_subgroup NULLS FIRST
       ) AS offence_key,
       offence_division, offence_subdivision, offence_subgroup
FROM typed_offences
WHERE offence_division IS NOT NULL
GROUP BY offence_division, offence_subdivision, offence_subgroup
