-- The macro staging file.
WITH records AS (
    SELECT fetched_at, unnest(try_cast(body AS JSON) -> '$[1][*]') AS r
    FROM {{latest_answers}}
    WHERE feed = 'macro' AND status = 'OK'
), parts AS (
    SELECT *, list_transform([r -> 'country', r -> 'indicator'], lambda entity:
        if(json_type(entity) = 'OBJECT',
            [nullif(entity ->> 'id', ''), nullif(entity ->> 'value', '')],
            [entity ->> '$', NULL])) AS p
    FROM records
), flat AS (
    SELECT coalesce(nullif(r ->> 'countryiso3code', ''), p[1][1], p[1][2], '') AS country_iso3,
        coalesce(p[1][2], p[1][1], '') AS country_name,
        coalesce(p[2][1], p[2][2], '') AS indicator,
        coalesce(nullif(r ->> 'indicator_name', ''), p[2][2], p[2][1], '') AS indicator_name,
        try_cast(regexp_extract(r ->> 'date', '^[0-9]{4}') AS INT) AS year,
        try_cast(r ->> 'value' AS DOUBLE) AS value,
        'macro feed' AS source_system, fetched_at AS extracted_at
    FROM parts
)
SELECT * FROM flat WHERE isfinite(value) AND year IS NOT NULL AND length(country_iso3) = 3
