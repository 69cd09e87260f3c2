-- uses: aq_location_rows
SELECT *
FROM aq_location_rows
WHERE location_name IS NULL
   OR NOT regexp_matches(lower(location_name), 'ebam|temporary|decommissioned|pilot|test|unit|mammoth|gbuapcd')
