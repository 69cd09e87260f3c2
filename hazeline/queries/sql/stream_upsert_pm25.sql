-- uses: upsert_pm25
SELECT * FROM upsert_pm25
