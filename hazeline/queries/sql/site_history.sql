WITH states AS (
    SELECT location_id, location_name, latitude, longitude, datetime_utc AS valid_from
    FROM pm25_raw
    WHERE location_id IS NOT NULL AND datetime_utc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_id, datetime_utc
        ORDER BY location_name DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST
    ) = 1
), changes AS (
    SELECT * FROM states
    WINDOW site AS (PARTITION BY location_id ORDER BY valid_from)
    QUALIFY row_number() OVER site = 1
         OR location_name IS DISTINCT FROM lag(location_name) OVER site
         OR latitude IS DISTINCT FROM lag(latitude) OVER site
         OR longitude IS DISTINCT FROM lag(longitude) OVER site
)
SELECT location_id, (row_number() OVER site)::INT AS version, location_name, latitude, longitude,
       valid_from, lead(valid_from) OVER site AS valid_to
FROM changes
WINDOW site AS (PARTITION BY location_id ORDER BY valid_from)
