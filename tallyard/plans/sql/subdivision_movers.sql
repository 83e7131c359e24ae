-- uses: subdivision_change
SELECT row_number() OVER (ORDER BY change_pct DESC, offence_division, offence_subdivision)::INTEGER
           AS rank_no,
       offence_division, offence_subdivision, start_count, end_count, change_pct
FROM subdivision_change
WHERE start_count >= 1000 AND end_count IS NOT NULL
QUALIFY rank_no <= 8 OR rank_no > count(*) OVER () - 8
