-- uses: area_rows
SELECT year, local_government_area, latitude, longitude, sum(n)::BIGINT AS measure_count,
       avg(rate) AS rate_per_100000
FROM area_rows JOIN lga_places USING (local_government_area)
WHERE product = 'Recorded offences' AND latitude IS NOT NULL AND NOT off_map
GROUP BY ALL
