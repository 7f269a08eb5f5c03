-- Requests, successes and staged rows per request, per type and overall.
WITH staged AS (
    SELECT request, count(*) AS n, min(year) AS first_year, max(year) AS last_year
    FROM {{staged_rates}}
    GROUP BY request
)
SELECT ['REQUEST', 'TYPE', NULL, 'TOTAL'][grouping(combo_type, request) + 1] AS breakdown,
    combo_type,
    request, count(*) AS request_count, count(*) FILTER (status = 'OK') AS ok_count,
    count(*) FILTER (status = 'NO_DATA') AS no_data_count, coalesce(sum(n), 0)::BIGINT AS row_count,
    min(first_year) AS first_year, max(last_year) AS last_year
FROM {{latest_answers}} LEFT JOIN staged USING (request)
WHERE feed = 'tariff'
GROUP BY ROLLUP (combo_type, request)
