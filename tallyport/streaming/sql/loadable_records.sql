-- The staged records that can load, with their counterparty and current product code.
SELECT *, if(kind = 'mir', reporter_code, partner_code) AS counterparty,
    coalesce(nullif(maps_to_hs6, ''), hs6) AS code
FROM {{staged_records}}
WHERE month BETWEEN 1 AND 12 AND flow_code IN ('X', 'M') AND primary_value_usd IS NOT NULL
    AND regexp_full_match(counterparty, '[0-9]{1,3}')
