-- Noted values against the last landed line of their cell.
WITH anchors AS (
    SELECT *, unnest(['HOME', 'MIRROR']) AS side,
        unnest([vn_anchor_usd, mirror_anchor_usd]) AS anchor_usd
    FROM mirror_cases
    WHERE upper(direction) IN ('EXPORT', 'IMPORT')
), found AS (
    SELECT case_id, side, anchor_usd, (
        SELECT first(primary_value_usd ORDER BY line_id DESC) FROM {{trimmed_lines}} l
        WHERE l.period = a.period AND l.hs6 = a.hs6 AND l.counterparty = a.partner_code
            AND (staging_file = 'mirror') = (side = 'MIRROR')
            AND flow_code = if((upper(direction) = 'EXPORT') = (side = 'HOME'), 'X', 'M')
    ) AS staged_usd
    FROM anchors a
    WHERE anchor_usd IS NOT NULL
)
SELECT *, CASE WHEN staged_usd IS NULL
    THEN if(side = 'HOME', 'MISSING_IN_EXTRACT', 'MISSING_IN_MIRROR')
    WHEN abs(staged_usd - anchor_usd) <= 0.01 THEN 'MATCH' ELSE 'MISMATCH' END AS status
FROM found
