-- uses: product_cells
SELECT product, year, local_government_area, status, sum(n)::BIGINT AS measure_count,
       100 * sum(n)
           / nullif(sum(sum(n)) OVER (PARTITION BY product, year, local_government_area), 0)
           AS share_pct
FROM product_cells
WHERE product <> 'Alleged offender incidents' AND local_government_area <> ''
GROUP BY product, year, local_government_area, status
