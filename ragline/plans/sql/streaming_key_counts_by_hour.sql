WITH keyed AS (SELECT *, list_filter(fields, lambda x: list_contains(['Eunuch', 'Female', 'Intersex', 'Male', 'Non-Binary', 'Transgender', 'unknown'], x))[1] AS key FROM (SELECT *, CASE WHEN line <> '' AND regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM person_lines))
SELECT date_trunc('hour', arrived_at AT TIME ZONE 'UTC') AS hour_start, key, count(*) AS rows FROM keyed GROUP BY ALL
