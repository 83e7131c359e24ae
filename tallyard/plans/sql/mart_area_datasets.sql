-- uses: area_profile, zone_trends, area_yoy
WITH by_product AS (
    SELECT *,
           unnest(['LGA recorded offences', 'LGA criminal incidents',
                   'LGA alleged offender incidents']) AS dataset,
           unnest(['Recorded offences', 'Criminal incidents', 'Alleged offender incidents'])
               AS product,
           unnest([recorded_offences, criminal_incidents, alleged_offender_incidents])
               AS measure_count,
           unnest([recorded_offences_rate, criminal_incidents_rate,
                   alleged_offender_incidents_rate]) AS rate_per_100000
    FROM area_profile
)
SELECT dataset, coalesce(product, 'Recorded offences') AS product, year, country, state,
       local_government_area, police_region, metro_regional, latitude, longitude, measure_count,
       rate_per_100000, yoy_count, yoy_pct
FROM (
    SELECT * FROM by_product WHERE measure_count IS NOT NULL
    UNION ALL BY NAME
    SELECT 'Metro regional recorded offences' AS dataset, *, avg_rate AS rate_per_100000
    FROM zone_trends
    UNION ALL BY NAME
    SELECT 'LGA YoY recorded offences' AS dataset, * FROM area_yoy QUALIFY year = max(year) OVER ()
)
