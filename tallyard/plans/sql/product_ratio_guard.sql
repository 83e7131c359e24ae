-- uses: statewide_product_trends, state_products
WITH products AS (
    SELECT product FROM state_products UNION ALL SELECT 'Unique offenders'
), pairs AS (
    SELECT a.product AS numerator, b.product AS denominator
    FROM products AS a JOIN products AS b ON a.product <> b.product
), ratios AS (
    SELECT a.product AS numerator, b.product AS denominator, year,
           a.measure_count / nullif(b.measure_count, 0) AS ratio
    FROM statewide_product_trends AS a JOIN statewide_product_trends AS b USING (year)
    QUALIFY year = max(year) OVER (PARTITION BY a.product, b.product)
)
SELECT numerator, denominator,
       ('Unique offenders' NOT IN (numerator, denominator))::INTEGER AS comparable, year, ratio
FROM pairs LEFT JOIN ratios USING (numerator, denominator)
