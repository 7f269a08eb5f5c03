-- The trade fact after the load.
SELECT * EXCLUDE (partner_code_src) FROM {{merged_trade}}
