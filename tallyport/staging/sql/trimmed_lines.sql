-- Landed lines with trimmed fields, empty ones null, and what they say once typed.
WITH trimmed AS (
    SELECT line_id, nullif(trim(COLUMNS(* EXCLUDE (line_id)), ' '), '') FROM trade_landing
), typed AS (
    SELECT line_id,
        try_cast(regexp_extract(COLUMNS('_value_usd$|^net_wgt_kg$|^qty$'),
            '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DECIMAL(18, 3))
    FROM trimmed
)
SELECT trimmed.* EXCLUDE (primary_value_usd, fob_value_usd, cif_value_usd, net_wgt_kg, qty),
    typed.* EXCLUDE (line_id),
    coalesce(regexp_full_match(period, '[0-9]{4}(0[1-9]|1[0-2])'), false) AS is_month,
    if(staging_file = 'mirror', reporter_code, partner_code) AS counterparty,
    coalesce(maps_to_hs6, hs6) AS code,
    try_strptime(extracted_at[:19], '%Y-%m-%dT%H:%M:%S') AS extracted_time
FROM trimmed JOIN typed USING (line_id)
