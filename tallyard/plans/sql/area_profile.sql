-- uses: area_rows, state_products
WITH firsts AS (
    SELECT * FROM area_rows JOIN state_products USING (product)
    QUALIFY row_no = min(row_no)
        OVER (PARTITION BY product, year, police_region, local_government_area)
)
SELECT year, police_region, local_government_area, metro_regional,
       max(n) FILTER (product = 'Recorded offences') AS recorded_offences,
       max(rate) FILTER (product = 'Recorded offences') AS recorded_offences_rate,
       max(n) FILTER (product = 'Criminal incidents') AS criminal_incidents,
       max(rate) FILTER (product = 'Criminal incidents') AS criminal_incidents_rate,
       max(n) FILTER (product = 'Alleged offender incidents') AS alleged_offender_incidents,
       max(rate) FILTER (product = 'Alleged offender incidents') AS alleged_offender_incidents_rate,
       'Merovia' AS country, 'Corvale' AS state, latitude, longitude
FROM firsts LEFT JOIN lga_places USING (local_government_area)
GROUP BY ALL
