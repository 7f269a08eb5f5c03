-- The trial calls with masked URLs, tidy notes and formatted values.
WITH valued AS (
    SELECT *, coalesce(
        try_cast(try_cast(sample_json AS JSON) ->> 'primaryValue' AS DECIMAL(38, 2)),
        try_cast(try_cast(sample_json AS JSON) ->> 'value' AS DECIMAL(38, 2))) AS amount
    FROM probe_results
)
SELECT array_to_string(regexp_extract_all(lower(test_name), '[a-z0-9]+'), '_')[:120] AS slug,
    tested_at, regexp_replace(url, '(subscription-key=)[^&]+', '\1***', 'g') AS url,
    trim(regexp_replace(replace(coalesce(note, ''), '|', '/'), '[\t-\r\x{85}\p{Z}]+', ' ',
        'g'))[:250]
        AS note,
    coalesce(if(amount < 0, '-', '') || format('{:,}', trunc(abs(amount))::BIGINT)
        || right(amount::VARCHAR, 3), '') AS value_text
FROM valued
