-- Every cell with its gap and grade.
SELECT * RENAME (v AS vn_value, m AS mirror_value),
    abs(coalesce(m - v, m, v)) AS abs_diff_usd, 100 * (m - v) / nullif(v, 0) AS pct_diff_vs_vn,
    {{grade}} AS discrepancy_level,
    CASE WHEN v IS NULL THEN 'Home has not published this cell; only the partner''s figure exists'
        WHEN m IS NULL THEN 'The partner has not reported this cell; only home''s figure exists'
        WHEN v = 0 THEN 'Home reports zero; check the direction and the unit before use'
    END AS reconciliation_note
FROM {{bilateral_cells}}
