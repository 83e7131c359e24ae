-- uses: first_area_rows
SELECT year, police_region, local_government_area, metro_regional, n AS measure_count,
       rate AS rate_per_100000, n - lag(n) OVER years AS yoy_count,
       100 * yoy_count / nullif(lag(n) OVER years, 0) AS yoy_pct,
       rate - lag(rate) OVER years AS yoy_rate
FROM first_area_rows
WHERE product = 'Recorded offences'
WINDOW years AS (PARTITION BY local_government_area ORDER BY year)
QUALIFY lag(n) OVER years IS NOT NULL
