-- uses: area_latest_snapshot
WITH lists (list_name, product, list_length) AS (VALUES
    ('offence_count', 'Recorded offences', 20),
    ('offence_rate', 'Recorded offences', 20),
    ('lowest_offence_rate', 'Recorded offences', 5),
    ('incident_rate', 'Criminal incidents', 10),
    ('offender_rate', 'Alleged offender incidents', 20)
), candidates AS (
    SELECT *, CASE list_name WHEN 'offence_count' THEN -measure_count
                             WHEN 'lowest_offence_rate' THEN rate_per_100000
                             ELSE -rate_per_100000 END AS sort_key
    FROM area_latest_snapshot JOIN lists USING (product)
)
SELECT list_name,
       row_number() OVER (PARTITION BY list_name ORDER BY sort_key, row_no)::INTEGER AS rank_no,
       row_no, year, police_region, local_government_area, metro_regional, measure_count,
       rate_per_100000
FROM candidates
WHERE sort_key IS NOT NULL
QUALIFY rank_no <= list_length
