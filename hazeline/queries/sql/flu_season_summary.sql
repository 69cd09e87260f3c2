SELECT region, (epiweek // 100 - CASE WHEN epiweek % 100 < 40 THEN 1 ELSE 0 END)::INT AS season, count(*) AS n_weeks,
       first(epiweek ORDER BY wili DESC, epiweek) FILTER (wili >= 0) AS peak_epiweek,
       max(wili) FILTER (wili >= 0) AS peak_wili,
       100 * sum(num_ili) FILTER (num_ili >= 0 AND num_patients > 0)
           / sum(num_patients) FILTER (num_ili >= 0 AND num_patients > 0) AS pooled_ili
FROM flu_raw
GROUP BY region, season
