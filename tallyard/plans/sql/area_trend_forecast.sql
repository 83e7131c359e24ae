-- uses: first_area_rows
WITH points AS (
    SELECT *, max(year) OVER (PARTITION BY product) AS held_out FROM first_area_rows
), lines AS (
    SELECT product, local_government_area, held_out, count(*)::INTEGER AS train_years,
           (count(*) * sum(year * n) - sum(year) * sum(n))
               / (count(*) * sum(year * year) - sum(year) * sum(year)) AS slope,
           avg(n) + slope * avg(held_out - year) AS expected_count
    FROM points
    WHERE year < held_out AND n IS NOT NULL
    GROUP BY product, local_government_area, held_out
    HAVING count(*) >= 3
)
SELECT product, local_government_area, held_out AS year, train_years, slope, expected_count,
       n AS actual_count
FROM lines
LEFT JOIN (FROM points WHERE year = held_out) USING (product, local_government_area, held_out)
