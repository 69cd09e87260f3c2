-- Every stored or staged site name beside its title-cased form, built letter by letter.
SELECT name,
       coalesce(array_to_string([
           CASE WHEN i = 1 OR regexp_matches(name[i - 1], '[\s\[\](){}/|\\<>!?@"^#$&~_,.:;*%+-]')
                THEN upper(name[i]) ELSE lower(name[i]) END
           FOR i IN generate_series(1, length(name))
       ], ''), '') AS title
FROM (SELECT location_name AS name FROM pm25_raw UNION SELECT locationname FROM pm25_staging)
WHERE name IS NOT NULL
