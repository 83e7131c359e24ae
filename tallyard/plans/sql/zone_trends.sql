-- uses: area_rows
SELECT year, metro_regional, count(DISTINCT local_government_area) AS areas,
       sum(n)::BIGINT AS measure_count, avg(rate) AS avg_rate, min(rate) AS min_rate,
       max(rate) AS max_rate
FROM area_rows
WHERE product = 'Recorded offences'
GROUP BY ALL
