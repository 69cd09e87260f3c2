-- uses: chunk_range_filter
SELECT * FROM chunk_range_filter WHERE week_start IS NOT NULL
