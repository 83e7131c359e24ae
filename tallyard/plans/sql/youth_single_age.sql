-- uses: typed_youth
WITH singles AS (
    SELECT year, sex, right(age_group, 2)::INTEGER AS age, sum(n)::BIGINT AS measure_count
    FROM typed_youth
    WHERE year IS NOT NULL AND category = 'Alleged Offender Incidents'
      AND lower(sex) IN ('males', 'females') AND age_group SIMILAR TO '0*1[0-7]'
    GROUP BY ALL
), peaks AS (
    SELECT year, age,
           sum(measure_count) = max(sum(measure_count)) OVER (PARTITION BY year) AS is_peak
    FROM singles GROUP BY year, age
)
SELECT year, sex, age, measure_count, coalesce(is_peak, false) AS is_peak_age
FROM singles JOIN peaks USING (year, age)
