-- uses: subdivision_change
SELECT row_number() OVER (
           ORDER BY round(end_rate, 6) DESC, offence_division, offence_subdivision
       )::INTEGER AS rank_no,
       offence_division, offence_subdivision, start_year, end_year, start_rate, end_rate
FROM subdivision_change
WHERE end_rate IS NOT NULL
QUALIFY rank_no <= 15
