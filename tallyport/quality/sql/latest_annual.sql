-- The latest fetch of each annual figure.
SELECT * FROM annual_totals
QUALIFY row_number() OVER (PARTITION BY hs6, flow_code, year
    ORDER BY fetched_at DESC, ok DESC, value_usd DESC NULLS LAST, cmd_desc DESC NULLS LAST) = 1
