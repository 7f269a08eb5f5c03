-- Every delivered description held against every product name.
WITH entries AS (
    SELECT DISTINCT nullif(trim(hs6, ' '), '') AS reported_hs6, trim(text, ' ') AS description
    FROM (
        SELECT hs6, commodity_desc AS text FROM trade_landing
        UNION ALL SELECT hs6, cmd_desc FROM annual_totals)
    WHERE trim(text, ' ') <> ''
), pairs AS (
    SELECT description, hs6, old_hs6, len(list_intersect(described, named)) AS shared,
        len(list_distinct(described || named)) AS either
    FROM (
        SELECT DISTINCT description,
            regexp_extract_all(lower(description), '[\p{L}0-9]+') AS described
        FROM entries),
        (SELECT *, regexp_extract_all(lower(name_en), '[\p{L}0-9]+') AS named FROM dim_commodity)
)
SELECT reported_hs6, description, hs6 AS matched_hs6, shared / either AS similarity,
    if(hs6 IS NULL, NULL, coalesce(reported_hs6 IN (hs6, old_hs6), false)) AS same_product
FROM entries
LEFT JOIN (SELECT * FROM pairs WHERE shared > 0 AND 10 * shared >= 7 * either) USING (description)
