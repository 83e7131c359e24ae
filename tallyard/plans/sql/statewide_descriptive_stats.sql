-- uses: statewide_product_trends
WITH figures AS (
    SELECT product, unnest(['count', 'rate']) AS measure,
           unnest([measure_count::DOUBLE, rate_per_100000]) AS figure
    FROM statewide_product_trends
)
SELECT product, measure, count(figure) AS n, avg(figure) AS mean, stddev_samp(figure) AS std,
       min(figure) AS min_value, quantile_cont(figure, 0.25) AS q1,
       quantile_cont(figure, 0.5) AS median, quantile_cont(figure, 0.75) AS q3,
       max(figure) AS max_value
FROM figures
GROUP BY ALL
