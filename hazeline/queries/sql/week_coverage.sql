-- uses: raw_entity_days
SELECT yearweek(date) AS epiweek, min(date)::DATE AS start_date, max(date)::DATE AS end_date,
       count(*) FILTER (feed = 'weather') AS weather_rows,
       count(*) FILTER (feed = 'flu') AS flu_rows,
       count(*) FILTER (feed = 'pm25') AS pm25_rows
FROM generate_series(DATE '2027-01-06' - 312 * 7, DATE '2027-01-06', INTERVAL 1 DAY) AS calendar(date)
LEFT JOIN raw_entity_days ON day = date::DATE
GROUP BY ALL
