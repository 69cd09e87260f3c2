-- uses: raw_entity_days
SELECT feed, grouping(entity) = 1 AS is_total, entity, count(*) AS row_count,
       min(day) AS first_day, max(day) AS last_day, (DATE '2027-01-06' - max(day))::INT AS days_behind
FROM raw_entity_days
GROUP BY feed, ROLLUP (entity)
