-- uses: area_rows
SELECT * FROM area_rows AS a
WHERE year = (SELECT max(year) FROM typed_totals AS t WHERE t.product = a.product)
