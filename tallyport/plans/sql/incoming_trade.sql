-- The winning lines as rows of the trade fact.
SELECT try_cast(period AS INT) AS date_key, partner_key, commodity_key,
    if(flow_code = 'X', 1, 2) AS flow_key, if(staging_file = 'mirror', 2, 1) AS perspective_key,
    batch_id, primary_value_usd, net_wgt_kg, qty, fob_value_usd, cif_value_usd,
    coalesce(hs6_original, w.hs6) AS hs6_reported,
    if(perspective_key = 2, mirror_role, NULL) AS mirror_role,
    if(perspective_key = 2 AND lower(is_reported) IN ('true', 'false'), lower(is_reported) = 'true',
        NULL)
        AS is_reported,
    w.partner_code AS partner_code_src, counterparty
FROM {{winning_lines}} w
JOIN {{load_dim_partner}} p ON p.partner_code = counterparty
JOIN {{load_dim_commodity}} c ON c.hs6 = code
