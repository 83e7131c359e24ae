-- uses: statewide_product_trends, division_trends, subdivision_change, top_subgroups
-- uses: status_shares, family_flag_share
SELECT dataset, coalesce(product, 'Recorded offences') AS product, year, offence_division,
       offence_subdivision, offence_subgroup, investigation_status, family_incident_flag,
       charge_status, measure_count, rate_per_100000, share_pct, yoy_count, yoy_pct
FROM (
    SELECT 'Statewide products' AS dataset, * FROM statewide_product_trends
    UNION ALL BY NAME
    SELECT 'Recorded offence divisions' AS dataset, * EXCLUDE (share_pct)
    FROM division_trends WHERE product = 'Recorded offences'
    UNION ALL BY NAME
    SELECT 'Offence subdivision change' AS dataset, offence_division, offence_subdivision,
           end_year AS year, end_count AS measure_count, change_count AS yoy_count,
           change_pct AS yoy_pct
    FROM subdivision_change
    UNION ALL BY NAME
    SELECT 'Recorded offence subgroups' AS dataset, year, offence_subgroup, measure_count
    FROM top_subgroups
    UNION ALL BY NAME
    SELECT 'Investigation status' AS dataset, year, status AS investigation_status, measure_count
    FROM status_shares WHERE product = 'Recorded offences'
    UNION ALL BY NAME
    SELECT 'Family incident offences' AS dataset, *
    FROM family_flag_share WHERE product = 'Recorded offences'
    UNION ALL BY NAME
    SELECT 'Charge status' AS dataset, *, status AS charge_status
    FROM status_shares WHERE product = 'Criminal incidents'
)
