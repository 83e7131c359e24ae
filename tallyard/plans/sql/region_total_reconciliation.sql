-- uses: area_rows
WITH printed AS (
    SELECT product, year, police_region, first(n ORDER BY row_no) AS printed_total
    FROM typed_totals
    WHERE year IS NOT NULL AND local_government_area ILIKE 'total'
    GROUP BY ALL
), summed AS (
    SELECT product, year, police_region, count(*) AS size, sum(n)::BIGINT AS area_sum
    FROM area_rows GROUP BY ALL
)
SELECT product, year, police_region, printed_total, coalesce(size, 0) AS area_rows, area_sum,
       printed_total - area_sum AS difference,
       CASE WHEN difference IS NULL THEN 'incomplete' WHEN difference = 0 THEN 'equal'
            ELSE 'differs' END AS status
FROM printed FULL JOIN summed USING (product, year, police_region)
WHERE police_region IS NOT NULL
