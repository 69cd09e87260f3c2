-- uses: pm25_measurements, pm25_weather, flu_weather, listed_regions
SELECT *, failures = 0 AS passed
FROM (VALUES
    ('pm25_measurements', 'sensor_id', 'not_null', (SELECT count(*) - count(sensor_id) FROM pm25_measurements)),
    ('pm25_measurements', 'datetime_utc', 'not_null', (SELECT count(*) - count(datetime_utc) FROM pm25_measurements)),
    ('pm25_measurements', 'pm25_value', 'not_null', (SELECT count(*) - count(pm25_value) FROM pm25_measurements)),
    ('pm25_measurements', 'pm25_value', 'non_negative', (SELECT count(*) FROM pm25_measurements WHERE pm25_value < 0)),
    ('pm25_daily', 'measurement_date', 'not_null', (SELECT count(*) - count(measurement_date) FROM pm25_daily)),
    ('pm25_daily', 'location_id', 'not_null', (SELECT count(*) - count(location_id) FROM pm25_daily)),
    ('pm25_daily', 'pm25_avg', 'not_null', (SELECT count(*) - count(pm25_avg) FROM pm25_daily)),
    ('pm25_daily', 'pm25_avg', 'non_negative', (SELECT count(*) FROM pm25_daily WHERE pm25_avg < 0)),
    ('pm25_daily', 'measurement_date,location_id', 'unique_combination',
        (SELECT count(*) FROM (SELECT 1 FROM pm25_daily GROUP BY measurement_date, location_id HAVING count(*) > 1))),
    ('flu_weather', 'epiweek', 'not_null', (SELECT count(*) - count(epiweek) FROM flu_weather)),
    ('flu_weather', 'wili', 'non_negative', (SELECT count(*) FROM flu_weather WHERE wili < 0)),
    ('flu_weather', 'ili', 'non_negative', (SELECT count(*) FROM flu_weather WHERE ili < 0)),
    ('flu_weather', 'region', 'accepted_values',
        (SELECT count(DISTINCT region) FROM flu_weather ANTI JOIN listed_regions USING (region))),
    ('pm25_weather', 'measurement_date', 'not_null', (SELECT count(*) - count(measurement_date) FROM pm25_weather)),
    ('pm25_weather', 'location_id', 'not_null', (SELECT count(*) - count(location_id) FROM pm25_weather)),
    ('pm25_weather', 'pm25_avg', 'non_negative', (SELECT count(*) FROM pm25_weather WHERE pm25_avg < 0))
) AS checks(model, column_name, check_name, failures)
