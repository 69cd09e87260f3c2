WITH RECURSIVE series AS (
    SELECT region, epiweek, wili, row_number() OVER (PARTITION BY region ORDER BY epiweek) AS step,
           count(*) OVER (PARTITION BY region) AS n_weeks
    FROM flu_raw
    WHERE wili >= 0
), smoothed AS (
    SELECT region, unnest(generate_series(1, 10)) / 10 AS alpha, step, wili AS level, 0::DOUBLE AS squares
    FROM series
    WHERE step = 1
    UNION ALL
    SELECT s.region, alpha, s.step, level + alpha * (wili - level), squares + (wili - level) ^ 2
    FROM smoothed p JOIN series s ON s.region = p.region AND s.step = p.step + 1
)
SELECT region, n_weeks, epiweek AS last_epiweek, alpha, sqrt(squares / (n_weeks - 1)) AS rmse, level AS forecast
FROM smoothed JOIN series USING (region, step)
WHERE step = n_weeks AND n_weeks >= 3
QUALIFY row_number() OVER (PARTITION BY region ORDER BY round(rmse, 9), alpha) = 1
