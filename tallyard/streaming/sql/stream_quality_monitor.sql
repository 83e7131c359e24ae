-- uses: typed_offences
SELECT published_at::DATE AS published_day, count(*) AS row_count,
       count(*) - count(offence_count) AS missing_count,
       count(*) FILTER (offence_count < 0) AS negative_count,
       count(*) FILTER (rate_per_100_000_population < 0) AS negative_rate,
       count(*) FILTER (published_at >= make_date(year, 7, 1)) AS late_rows,
       100 * (1 - missing_count / row_count) AS completeness,
       greatest(0, 100 * (1 - (negative_count + negative_rate) / row_count)) AS validity
FROM typed_offences
GROUP BY published_day
