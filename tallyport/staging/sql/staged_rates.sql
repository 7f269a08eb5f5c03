-- The stageable observations of the latest tariff answers, with their request.
-- DuckDB has no XML reader: tags are found by pattern, and a document that does not close its
-- root element counts as malformed.
WITH documents AS (
    SELECT request, combo_type, fetched_at, regexp_replace(body, '(</?)\w+:', '\1', 'g') AS xml
    FROM {{latest_answers}}
    WHERE feed = 'tariff' AND status = 'OK'
), series AS (
    SELECT * EXCLUDE (xml), unnest(string_split(xml, '<Series')[2:]) AS content
    FROM documents
    WHERE ends_with(rtrim(xml, E' \n'), '</' || regexp_extract(xml, '<(\w+)', 1) || '>')
), observations AS (
    SELECT *,
        unnest(regexp_extract_all(content, '<Obs\b[^>]*')) || split_part(content, '>', 1) AS tags
    FROM series
), attributes AS (
    SELECT *, list_transform(
        ['REPORTER', 'PARTNER', 'PRODUCTCODE', 'TIME_PERIOD', 'TARIFFTYPE', 'OBS_VALUE',
            'OBS_VALUE_MEASURE', 'MIN_RATE', 'MAX_RATE', 'TOTALNOOFLINES', 'NBR_PREF_LINES',
            'NBR_MFN_LINES', 'NOMENCODE', 'DATATYPE'],
        lambda name: replace(
            string_split(string_split(replace(tags, '''', '"'), ' ' || name || '="')[2], '"')[1],
            '&amp;', '&')) AS a
    FROM observations
)
SELECT request, combo_type, coalesce(a[1], '') AS reporter_code, coalesce(a[2], '') AS partner_code,
    coalesce(a[3], '') AS hs6, try_cast(a[4] AS INT) AS year, coalesce(a[5], '') AS tariff_type,
    try_cast(a[6] AS DECIMAL(9, 4)) AS rate_pct, coalesce(a[7], '') AS measure,
    try_cast(a[8] AS DECIMAL(9, 4)) AS min_rate, try_cast(a[9] AS DECIMAL(9, 4)) AS max_rate,
    try_cast(a[10] AS INT) AS total_lines, try_cast(a[11] AS INT) AS pref_lines,
    try_cast(a[12] AS INT) AS mfn_lines, coalesce(a[13], '') AS nomenclature,
    coalesce(a[14], 'Reported') AS datatype, 'tariff feed' AS source_system,
    fetched_at AS extracted_at
FROM attributes
WHERE a[6] NOT IN ('', '.') AND regexp_full_match(a[4], '[0-9]{4}') AND a[4] >= '2015'
