-- The stageable records of every home, bridge and mirror delivery, superseded ones included.
WITH files AS (
    SELECT file_id, saved_at, split_part(file_name, '_', 1) AS kind, try_cast(body AS JSON) AS doc
    FROM trade_batches
    WHERE regexp_matches(file_name, '^(vn|vnbr|mir)_')
), envelopes AS MATERIALIZED (
    SELECT file_id, saved_at, kind, doc ->> 'batch_id' AS batch_id, doc ->> 'flow' AS flow,
        doc ->> 'reporter' AS reporter,
        kind = 'vnbr' OR (kind = 'mir' AND try_cast(doc ->> 'year' AS INT) < 2022) AS is_old,
        doc -> '$.rows_raw[*]' AS elements
    FROM files
), records AS (
    SELECT * EXCLUDE (elements), unnest(elements) AS r, generate_subscripts(elements, 1) AS position
    FROM envelopes
), kept AS (
    SELECT * EXCLUDE (r), r ->> 'period' AS period, r ->> 'cmdCode' AS hs6,
        if(kind = 'mir', coalesce(r ->> 'flowCode', '?'), flow) AS flow_code,
        coalesce(r ->> 'reporterCode', if(kind = 'mir', reporter, '704')) AS reporter_code,
        if(kind = 'mir', '704', coalesce(trim(r ->> 'partnerCode', ' '), '')) AS partner_code,
        list_transform([r ->> 'partnerDesc', r ->> 'cmdDesc'], lambda label: trim(
            regexp_replace(coalesce(label, ''), '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' ')) AS labels,
        list_transform(r ->> ['primaryValue', 'fobvalue', 'cifvalue', 'netWgt', 'qty'],
            lambda measure: try_cast(measure AS DECIMAL(18, 3))) AS measures,
        if(kind = 'mir', coalesce((r -> 'isReported')::VARCHAR, '') NOT IN ('false', 'null'), NULL)
            AS is_reported
    FROM records
    WHERE regexp_full_match(r ->> 'period', '[0-9]{6}')
        AND regexp_full_match(r ->> 'cmdCode', '[0-9]{6}')
        AND coalesce(r ->> 'motCode', '0') = '0'
        AND coalesce(r ->> 'customsCode', 'C00') = 'C00'
        AND coalesce(r ->> 'partner2Code', '0') = '0'
), bridged AS (
    SELECT *,
        coalesce((SELECT min(c.hs6) FROM dim_commodity c WHERE is_old AND c.old_hs6 = kept.hs6), '')
            AS maps_to_hs6
    FROM kept
)
SELECT file_id, saved_at, kind, position,
    file_id IN (SELECT file_id FROM {{latest_files}}) AS is_latest,
    batch_id, period, period[:4]::INT AS year, period[5:]::INT AS month, flow_code, reporter_code,
    partner_code, labels[1][:120] AS partner_name, partner_code = '0' AS is_aggregate_partner,
    b.hs6, labels[2][:200] AS commodity_desc, measures[1] AS primary_value_usd,
    measures[2] AS fob_value_usd, measures[3] AS cif_value_usd, measures[4] AS net_wgt_kg,
    measures[5] AS qty, 'trade feed' AS source_system,
    if(kind = 'mir', 'PARTNER_MIRROR', 'VN_REPORTED') AS reporting_perspective,
    saved_at AS extracted_at, is_reported,
    CASE WHEN flow_code = 'M' AND side IN ('EXPORT', 'BOTH') THEN 'RECON_VN_EXPORT'
        WHEN flow_code = 'X' AND side IN ('IMPORT', 'BOTH') THEN 'RECON_VN_IMPORT'
        ELSE 'INFO_EXTRA' END AS mirror_role,
    b.hs6 AS hs6_original, maps_to_hs6, if(is_old, 'HS2017', 'HS2022') AS hs_nomenclature
FROM bridged b
LEFT JOIN dim_commodity c ON c.hs6 = coalesce(nullif(maps_to_hs6, ''), b.hs6)
