-- uses: product_cells
WITH spans AS (
    SELECT product, min(year) AS start_year, max(year) AS end_year FROM product_cells GROUP BY ALL
), scoped AS (
    SELECT product, 'division' AS scope, offence_division, year, n FROM product_cells
    UNION ALL
    SELECT product, 'total', NULL, year, n FROM product_cells
), sums AS (
    SELECT product, scope, offence_division, start_year, end_year,
           sum(n) FILTER (year = start_year)::BIGINT AS start_count,
           sum(n) FILTER (year = end_year)::BIGINT AS end_count
    FROM scoped JOIN spans USING (product)
    GROUP BY ALL
)
SELECT *, end_count - start_count AS change_count,
       100 * change_count / nullif(start_count, 0) AS change_pct
FROM sums
