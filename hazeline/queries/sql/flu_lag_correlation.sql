-- uses: weather_weekly
SELECT f.region, lag_weeks, count(*) AS n_pairs,
       CASE WHEN min(wili) < max(wili) AND max(temp_mean_epiwk) - min(temp_mean_epiwk) > 1e-11
            THEN corr(wili, temp_mean_epiwk) END AS correlation
FROM (SELECT *, unnest(range(9))::INT AS lag_weeks FROM flu_raw WHERE wili >= 0) f
JOIN weather_weekly w ON w.region = f.region AND w.epiweek = yearweek(week_start - 7 * lag_weeks)
WHERE temp_mean_epiwk IS NOT NULL
GROUP BY f.region, lag_weeks
HAVING n_pairs >= 3
