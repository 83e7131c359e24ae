-- uses: dated_offences, typed_incidents, typed_offenders
SELECT * FROM (
    SELECT 'Recorded offences' AS product, investigation_status AS status, * FROM dated_offences
    UNION ALL BY NAME
    SELECT 'Criminal incidents' AS product, charge_status AS status, * FROM typed_incidents
    UNION ALL BY NAME
    SELECT 'Alleged offender incidents' AS product, * FROM typed_offenders
)
WHERE year IS NOT NULL
