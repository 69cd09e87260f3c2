-- uses: lenient_cast, flu_payload_rows
SELECT payload_id, pos, region, epiweek,
       CASE WHEN epiweek IS NULL THEN 'no_week'
            WHEN epiweek < chunk_start OR epiweek > chunk_end THEN 'outside_chunk'
            ELSE 'not_iso_week' END AS reason
FROM lenient_cast ANTI JOIN flu_payload_rows USING (payload_id, pos)
