-- The outcome of each spot check, without its free-text note.
WITH sides AS (
    SELECT case_id, upper(direction) AS direction, api_ok,
        (SELECT arg_max([primary_value_usd, net_wgt_kg], trade_key) FROM fact_trade
            WHERE date_key::VARCHAR = period AND hs6_reported = hs6 AND perspective_key = 1
                AND flow_key = if(upper(direction) = 'EXPORT', 1, 2)
                AND partner_code_src = partner_code)::DECIMAL(28, 3)[] AS home,
        (SELECT arg_max([primary_value_usd, net_wgt_kg], trade_key) FROM fact_trade
            WHERE date_key::VARCHAR = period AND hs6_reported = hs6 AND perspective_key = 2
                AND flow_key = if(upper(direction) = 'EXPORT', 2, 1)
                AND reporter_code = partner_code)::DECIMAL(28, 3)[] AS mirror
    FROM mirror_cases
    WHERE upper(direction) IN ('EXPORT', 'IMPORT')
)
SELECT case_id, direction, v AS vn_value_usd, m AS mirror_value_usd, m - v AS value_diff,
    100 * abs(m - v) / nullif(abs(v), 0) AS pct_diff_vs_vn,
    100 * abs(m - v) / nullif(greatest(abs(v), abs(m)), 0) AS pct_diff_vs_max,
    mirror[2] - home[2] AS net_wgt_diff,
    100 * abs(net_wgt_diff) / nullif(abs(home[2]), 0) AS pct_net_wgt_diff_vs_vn,
    CASE WHEN NOT coalesce(api_ok, false) THEN 'API_ERROR'
        WHEN coalesce(v, m) IS NULL THEN 'NO_DATA_BOTH'
        WHEN v = 0 AND m IS NOT NULL THEN 'HAS_DATA_BUT_CANNOT_COMPARE'
        ELSE {{grade}} END AS discrepancy_level
FROM (SELECT *, home[1] AS v, mirror[1] AS m FROM sides)
