-- Every ISO week of three centuries, with its Monday.
SELECT yearweek(monday) AS epiweek, monday::DATE AS week_start
FROM generate_series(DATE '1900-01-01', DATE '2200-01-01', INTERVAL 7 DAY) AS mondays(monday)
