-- uses: statewide_product_trends
SELECT year, o.measure_count AS recorded_offences, i.measure_count AS criminal_incidents,
       a.measure_count AS alleged_offender_incidents, o.rate_per_100000 AS offence_rate,
       o.yoy_pct AS recorded_offences_yoy_pct, i.yoy_pct AS criminal_incidents_yoy_pct,
       a.yoy_pct AS alleged_offender_incidents_yoy_pct
FROM (FROM statewide_product_trends WHERE product = 'Recorded offences') AS o
FULL JOIN (FROM statewide_product_trends WHERE product = 'Criminal incidents') AS i USING (year)
FULL JOIN (FROM statewide_product_trends WHERE product = 'Alleged offender incidents') AS a
    USING (year)
