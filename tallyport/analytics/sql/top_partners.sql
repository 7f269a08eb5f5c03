-- The partners that fewer than five others exceed.
SELECT calendar_year, partner_name, flow_key, total AS total_value_usd,
    (1 + count(*) OVER larger)::INT AS rank_in_year,
    (1 + count(DISTINCT total) OVER larger)::INT AS dense_rank_in_year
FROM {{partner_years}}
WINDOW larger AS (PARTITION BY calendar_year, flow_key ORDER BY total DESC
    RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
QUALIFY rank_in_year <= 5
