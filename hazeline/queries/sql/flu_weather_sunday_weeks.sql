-- uses: listed_regions
-- A Sunday-start week is numbered by its Wednesday's place among that year's Wednesdays.
WITH calendar AS (
    SELECT year(wednesday) * 100 + (dayofyear(wednesday) + 6) // 7 AS epiweek, wednesday::DATE - 3 AS sunday
    FROM generate_series(DATE '1900-01-03', DATE '2200-01-01', INTERVAL 7 DAY) AS wednesdays(wednesday)
)
SELECT region, epiweek, sunday, wili,
       avg(temp_mean) AS temp_mean_epiwk, avg(temp_max) AS temp_max_epiwk, avg(temp_min) AS temp_min_epiwk
FROM flu_raw
JOIN listed_regions USING (region)
LEFT JOIN calendar USING (epiweek)
LEFT JOIN weather_raw ON lower(region_label) = region AND date BETWEEN sunday AND sunday + 6
GROUP BY ALL
