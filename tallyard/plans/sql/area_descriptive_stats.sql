-- uses: latest_area_rows
WITH figures AS (
    SELECT product, 'count' AS measure, year, n::DOUBLE AS figure FROM latest_area_rows
    UNION ALL
    SELECT product, 'rate', year, rate FROM latest_area_rows
)
SELECT product, measure, year, count(figure) AS n, avg(figure) AS mean, stddev_samp(figure) AS std,
       min(figure) AS min_value, quantile_cont(figure, 0.25) AS q1,
       quantile_cont(figure, 0.5) AS median, quantile_cont(figure, 0.75) AS q3,
       max(figure) AS max_value
FROM figures
GROUP BY ALL
