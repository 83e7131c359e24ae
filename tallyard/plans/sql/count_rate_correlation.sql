-- uses: latest_area_rows
SELECT product, year, count(n + rate) AS pairs,
       CASE WHEN isfinite(corr(n, rate)) THEN corr(n, rate) END AS pearson_r
FROM latest_area_rows
GROUP BY product, year
