-- Estimated records in the latest raw files, by partner kind and reporter.
WITH files AS (
    SELECT try_cast(ltrim(body, chr(65279)) AS JSON) AS doc
    FROM {{latest_files}}
    WHERE NOT starts_with(file_name, 'manifest')
), elements AS (
    SELECT unnest(list_filter([doc, doc -> 'rows_raw', doc -> 'rows', doc -> 'data'],
        lambda part: json_type(part) = 'ARRAY')[1] -> '$[*]') AS r
    FROM files
), records AS (
    SELECT if(coalesce(trim(r ->> 'partnerCode', ' '), '') IN ('', '0'), 'WORLD', 'BILATERAL')
            AS partner_kind,
        coalesce(nullif(r ->> 'reporterCode', ''), '?') AS reporter_code,
        (r -> 'isReported')::VARCHAR IN ('false', 'null') AS is_estimate
    FROM elements
    WHERE json_type(r) = 'OBJECT'
)
SELECT partner_kind, reporter_code, count(*) AS record_count,
    count(*) FILTER (is_estimate) AS estimated_count,
    (100 * estimated_count / record_count)::DECIMAL(38, 12)::DECIMAL(5, 2) AS pct_estimated
FROM records
GROUP BY partner_kind, ROLLUP (reporter_code)
