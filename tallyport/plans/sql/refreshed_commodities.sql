-- The product dimension after the load, with the retired codes that are bridged to it.
SELECT loaded.*, old_hs6
FROM {{load_dim_commodity}} loaded LEFT JOIN dim_commodity USING (commodity_key)
