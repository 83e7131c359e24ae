-- uses: typed_totals
SELECT row_no, product, year, year_ending, police_region, local_government_area,
       n AS measure_count, rate AS rate_per_100_000_population,
       coalesce(local_government_area ILIKE 'total', false)::INTEGER AS is_region_total,
       CASE is_region_total WHEN 1 THEN 'Police region total' ELSE 'LGA' END AS geography_type,
       CASE is_region_total WHEN 0 THEN metro_regional END AS metro_regional
FROM typed_totals
