-- uses: statewide_product_trends, long_term_change, youth_vs_adult, home_vs_nation, quality_report
WITH latest AS (
    SELECT * FROM statewide_product_trends QUALIFY year = max(year) OVER (PARTITION BY product)
), state AS (
    SELECT max(measure_count) FILTER (product = 'Recorded offences') AS offence_count,
           max(rate_per_100000) FILTER (product = 'Recorded offences') AS offence_rate,
           max(yoy_pct) FILTER (product = 'Recorded offences') AS offence_yoy_pct,
           (SELECT change_pct FROM long_term_change
            WHERE product = 'Recorded offences' AND scope = 'total') AS offence_long_term_pct,
           max(measure_count) FILTER (product = 'Criminal incidents') AS incident_count,
           max(yoy_pct) FILTER (product = 'Criminal incidents') AS incident_yoy_pct,
           max(measure_count) FILTER (product = 'Alleged offender incidents') AS offender_count,
           max(yoy_pct) FILTER (product = 'Alleged offender incidents') AS offender_yoy_pct,
           (SELECT known_age_count FROM youth_vs_adult
            WHERE age_band = 'Youth (10-17)' AND year = (SELECT max(year) FROM youth_vs_adult))
               AS youth_count
    FROM latest
), newest_release AS (
    SELECT * EXCLUDE (release_id, financial_year) FROM home_vs_nation
    WHERE home_offenders IS NOT NULL ORDER BY release_id DESC LIMIT 1
)
SELECT state.*, 100 * youth_count / nullif(offender_count, 0) AS youth_share_pct, newest_release.*,
       (SELECT max(overall) FROM quality_report) AS quality_score
FROM state LEFT JOIN newest_release ON true
