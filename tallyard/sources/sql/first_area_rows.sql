-- uses: area_rows
SELECT * FROM area_rows
QUALIFY row_number() OVER (PARTITION BY product, year, local_government_area ORDER BY row_no) = 1
