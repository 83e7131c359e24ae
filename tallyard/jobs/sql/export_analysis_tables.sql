-- uses: statewide_product_trends, division_trends, subdivision_change, area_latest_snapshot
-- uses: area_yoy, zone_trends, top_subgroups, status_shares, family_flag_share, quality_snapshot
-- uses: product_comparison, sex_share, youth_vs_adult, jurisdiction_ranking, home_vs_nation
SELECT 'statewide_product_trends' AS export_name, count(*) AS row_count, 7 AS column_count
FROM statewide_product_trends
UNION ALL SELECT 'division_trends', count(*), 6 FROM division_trends
UNION ALL SELECT 'subdivision_change', count(*), 10 FROM subdivision_change
UNION ALL SELECT 'area_latest_snapshot', count(*), 8 FROM area_latest_snapshot
UNION ALL SELECT 'area_yoy', count(*), 9 FROM area_yoy
UNION ALL SELECT 'zone_trends', count(*), 7 FROM zone_trends
UNION ALL SELECT 'top_subgroups', count(*), 7 FROM top_subgroups
UNION ALL SELECT 'status_shares', count(*), 5 FROM status_shares
UNION ALL SELECT 'family_flag_share', count(*), 6 FROM family_flag_share
UNION ALL SELECT 'quality_snapshot', count(*), 9 FROM quality_snapshot
UNION ALL SELECT 'product_comparison', count(*), 6 FROM product_comparison
UNION ALL SELECT 'sex_share', count(*), 4 FROM sex_share
UNION ALL SELECT 'youth_vs_adult', count(*), 4 FROM youth_vs_adult
UNION ALL SELECT 'jurisdiction_ranking', count(*), 8 FROM jurisdiction_ranking
UNION ALL SELECT 'home_vs_nation', count(*), 11 FROM home_vs_nation
