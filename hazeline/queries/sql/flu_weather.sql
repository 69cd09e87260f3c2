-- uses: listed_regions, weather_weekly
SELECT * EXCLUDE (source_url, chunk_start, chunk_end, inserted_at)
FROM flu_raw JOIN listed_regions USING (region) LEFT JOIN weather_weekly USING (region, epiweek)
