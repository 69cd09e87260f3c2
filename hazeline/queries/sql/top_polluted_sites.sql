-- uses: site_day_levels
SELECT month_start,
       row_number() OVER (PARTITION BY month_start ORDER BY round(pm25_avg, 6) DESC, location_id)::INT AS site_rank,
       location_id, n_days, pm25_avg
FROM (
    SELECT date_trunc('month', day)::DATE AS month_start, location_id, count(*) AS n_days, avg(level) AS pm25_avg
    FROM site_day_levels
    GROUP BY ALL
)
QUALIFY site_rank <= 10
