-- uses: long_mart, age_distribution, sex_share, area_latest_snapshot, product_comparison
-- uses: jurisdiction_ranking
SELECT 'long_mart' AS extract_name, sum(row_count)::BIGINT AS row_count FROM long_mart
UNION ALL SELECT 'statewide_product_trends', count(*) FROM statewide_product_trends
UNION ALL SELECT 'division_trends', count(*) FROM division_trends
UNION ALL SELECT 'area_profile', count(*) FROM area_profile
UNION ALL SELECT 'zone_trends', count(*) FROM zone_trends
UNION ALL SELECT 'area_yoy', count(*) FROM area_yoy
UNION ALL SELECT 'status_shares', count(*) FROM status_shares
UNION ALL SELECT 'family_flag_share', count(*) FROM family_flag_share
UNION ALL SELECT 'age_distribution', count(*) FROM age_distribution
UNION ALL SELECT 'sex_share', count(*) FROM sex_share
UNION ALL SELECT 'youth_vs_adult', count(*) FROM youth_vs_adult
UNION ALL SELECT 'youth_single_age', count(*) FROM youth_single_age
UNION ALL SELECT 'principal_offence_totals', count(*) FROM principal_offence_totals
UNION ALL SELECT 'area_latest_snapshot', count(*) FROM area_latest_snapshot
UNION ALL SELECT 'quality_report', count(*) FROM quality_report
UNION ALL SELECT 'product_comparison', count(*) FROM product_comparison
UNION ALL SELECT 'jurisdiction_ranking', count(*) FROM jurisdiction_ranking
UNION ALL SELECT 'national_trend_yoy', count(*) FROM national_trend_yoy
UNION ALL SELECT 'product_note', count(*) FROM product_note
