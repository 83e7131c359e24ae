SELECT * FROM (VALUES
    ('Recorded offences', 'lga_offences', 'lga_offence_totals'),
    ('Criminal incidents', 'lga_incidents', 'lga_incident_totals'),
    ('Alleged offender incidents', 'lga_offenders', 'lga_offender_totals')
) AS products (product, detail_table, totals_table)
