-- uses: listed_points
SELECT point_id, unnest(generate_series(DATE '2022-01-01', DATE '2027-01-06', INTERVAL 1 DAY))::DATE AS date
FROM listed_points
EXCEPT
SELECT point_id, date FROM weather_raw
