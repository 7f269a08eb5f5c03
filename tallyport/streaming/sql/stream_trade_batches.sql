-- The winning record of each grain over all deliveries.
SELECT if(kind = 'mir', 2, 1) AS perspective_key, period::INT AS date_key,
    counterparty AS partner_code, code AS hs6, flow_code, hs6_original AS hs6_reported,
    primary_value_usd, net_wgt_kg, qty, is_reported, batch_id, file_id
FROM {{loadable_records}}
QUALIFY row_number() OVER (
    PARTITION BY kind = 'mir', period, counterparty, code, flow_code
    ORDER BY kind = 'vnbr' DESC, saved_at DESC, file_id DESC, position DESC) = 1
