-- Every landed line, typed.
SELECT line_id, staging_file, batch_id,
    try_cast(regexp_extract(period, '^[0-9]{6}$') AS INT) AS date_key, flow_code, reporter_code,
    partner_code, partner_name,
    coalesce(lower(is_aggregate_partner) = 'true', false) AS is_aggregate_partner, hs6,
    commodity_desc, primary_value_usd, fob_value_usd, cif_value_usd, net_wgt_kg, qty,
    extracted_time AS extracted_at,
    CASE lower(is_reported) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_reported,
    mirror_role, hs6_original, maps_to_hs6
FROM {{trimmed_lines}}
