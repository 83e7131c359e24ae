-- uses: product_cells, first_area_rows, state_products
WITH details AS (
    SELECT product, year, local_government_area, sum(n)::BIGINT AS detail_count,
           count(*) AS size, count(*) - count(n) AS unreadable
    FROM product_cells
    WHERE local_government_area <> '' AND local_government_area NOT ILIKE 'total'
    GROUP BY ALL
)
SELECT product, year, local_government_area, n AS published_count, detail_count,
       coalesce(size, 0) AS detail_rows, coalesce(unreadable, 0) AS unreadable_rows,
       n - detail_count AS difference,
       CASE WHEN difference IS NULL THEN 'incomplete' WHEN difference = 0 THEN 'equal'
            ELSE 'differs' END AS status
FROM details FULL JOIN first_area_rows USING (product, year, local_government_area)
WHERE product IN (SELECT product FROM state_products)
