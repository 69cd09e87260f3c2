-- uses: listed_regions, weather_weekly
WITH flu AS (
    SELECT region, epiweek, week_start, CASE WHEN wili >= 0 THEN wili END AS wili
    FROM flu_raw SEMI JOIN listed_regions USING (region)
)
SELECT region, epiweek, wili,
       (SELECT wili FROM flu WHERE region = f.region AND week_start = f.week_start - 7) AS wili_lag1,
       (SELECT wili FROM flu WHERE region = f.region AND week_start = f.week_start - 14) AS wili_lag2,
       (SELECT wili FROM flu WHERE region = f.region AND week_start = f.week_start - 364) AS wili_lag52,
       (SELECT avg(wili) FROM flu WHERE region = f.region AND f.week_start - week_start BETWEEN 0 AND 21) AS wili_mean4,
       (SELECT temp_mean_epiwk FROM weather_weekly
        WHERE region = f.region AND epiweek = yearweek(f.week_start - 7)) AS temp_lag1,
       yearweek(week_start + 7) AS next_epiweek,
       (SELECT wili FROM flu WHERE region = f.region AND week_start = f.week_start + 7) AS wili_next
FROM flu f
