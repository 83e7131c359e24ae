-- uses: dated_offences
SELECT row_number() OVER (
           ORDER BY sum(n) DESC, offence_division, offence_subdivision, offence_subgroup
       )::INTEGER AS rank_no,
       year, offence_division, offence_subdivision, offence_subgroup,
       sum(n)::BIGINT AS measure_count, sum(rate) AS rate_per_100000
FROM dated_offences
WHERE year = (SELECT max(year) FROM lga_offences)
GROUP BY year, offence_division, offence_subdivision, offence_subgroup
QUALIFY rank_no <= 15
