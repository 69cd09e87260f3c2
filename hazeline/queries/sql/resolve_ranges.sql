WITH typed AS (
    SELECT request_id, feed, entity,
           coalesce(trim(start_text, ' '), '') AS first_text,
           [
               CASE WHEN strftime(TRY_CAST(text AS DATE), '%Y-%m-%d') = text THEN TRY_CAST(text AS DATE) END
               FOR text IN [first_text, coalesce(nullif(trim(end_text, ' '), ''), '2027-01-06')]
           ] AS days,
           [CASE WHEN feed = 'flu' THEN date_trunc('week', day)::DATE ELSE day END FOR day IN days] AS bounds,
           CASE WHEN first_text = '' THEN 'missing_start'
                WHEN bounds[1] IS NULL THEN 'bad_start'
                WHEN bounds[2] IS NULL THEN 'bad_end'
                WHEN bounds[2] < bounds[1] THEN 'reversed' END AS error
    FROM backfill_requests
)
SELECT request_id, feed, entity,
       CASE WHEN error IS NULL THEN bounds[1] END AS start_date,
       CASE WHEN error IS NULL THEN bounds[2] END AS end_date,
       error
FROM typed
